SELECT * FROM ({shop_satisfaction}) WHERE lower(rtrim(satisfaction_level)) = lower(rtrim('Satisfied'))
