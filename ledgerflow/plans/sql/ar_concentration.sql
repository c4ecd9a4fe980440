WITH totals AS (
    SELECT customer_name, sum(balance) AS total FROM ar_aging_rows GROUP BY customer_name
),
ranked AS (
    SELECT total, rank() OVER (ORDER BY total DESC) AS rnk FROM totals
),
agg AS (
    SELECT CAST(sum(total) FILTER (WHERE rnk <= 8) AS DECIMAL(28,2)) AS top8_balance,
           CAST(sum(total) AS DECIMAL(28,2)) AS total_balance
    FROM ranked
)
SELECT top8_balance, total_balance,
       CASE WHEN total_balance IS NULL OR total_balance = 0 THEN NULL
            ELSE CAST(top8_balance AS DOUBLE) / CAST(total_balance AS DOUBLE) END AS concentration,
       'Top 8 customers hold ' || CAST(round(coalesce(CASE WHEN total_balance IS NULL OR total_balance = 0 THEN NULL
            ELSE CAST(top8_balance AS DOUBLE) / CAST(total_balance AS DOUBLE) END, 0) * 100) AS BIGINT) || '% of total AR' AS insight
FROM agg
