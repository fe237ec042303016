SELECT a.*, l.state FROM accounts a LEFT JOIN locations l ON l.location_id = a.location_id
