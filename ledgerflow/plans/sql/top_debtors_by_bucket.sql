WITH totals AS (
    SELECT customer_name, sum(balance) AS total FROM ar_aging_rows GROUP BY customer_name
),
ranked AS (
    SELECT customer_name, rank() OVER (ORDER BY total DESC) AS rnk FROM totals
)
SELECT a.customer_name, a.aging_bucket, CAST(sum(a.balance) AS DECIMAL(28,2)) AS balance
FROM ar_aging_rows a
WHERE a.customer_name IN (SELECT customer_name FROM ranked WHERE rnk <= 8)
GROUP BY 1, 2
