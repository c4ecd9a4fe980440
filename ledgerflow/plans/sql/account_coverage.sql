SELECT statement, count(*) AS account_count FROM account_rows GROUP BY statement
