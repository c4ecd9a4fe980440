WITH month_ends AS (
    SELECT last_day(CAST(m AS DATE)) AS reported_on FROM range(DATE '2000-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS r(m)
),
reported AS (
    SELECT CAST(date_trunc('month', v.invoice_date) AS DATE) AS month, e.reported_on,
           CAST(sum(v.amount) AS DECIMAL(28,2)) AS revenue, count(*) AS invoice_count
    FROM version_rows v JOIN month_ends e
      ON CAST(v.in_force_from AS TIMESTAMP) < e.reported_on + INTERVAL 1 DAY
     AND (v.in_force_to IS NULL OR CAST(v.in_force_to AS TIMESTAMP) >= e.reported_on + INTERVAL 1 DAY)
     AND e.reported_on >= last_day(v.invoice_date)
    GROUP BY ALL
)
SELECT *, CAST(revenue - lag(revenue) OVER (PARTITION BY month ORDER BY reported_on) AS DECIMAL(28,2)) AS change FROM reported
