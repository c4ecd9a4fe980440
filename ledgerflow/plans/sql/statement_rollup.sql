SELECT 0 AS level, statement, section, subsection, account_name, count(*) AS account_count FROM account_rows GROUP BY 2, 3, 4, 5
UNION ALL SELECT 1, statement, section, subsection, NULL, count(*) FROM account_rows GROUP BY 2, 3, 4
UNION ALL SELECT 2, statement, section, NULL, NULL, count(*) FROM account_rows GROUP BY 2, 3
UNION ALL SELECT 3, statement, NULL, NULL, NULL, count(*) FROM account_rows GROUP BY 2
