SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(8 AS INTEGER) AS n_columns FROM retail_lines
