SELECT country, aging_bucket, count(*) AS invoice_count, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
FROM ar_aging_rows GROUP BY 1, 2
