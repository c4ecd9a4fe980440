WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(
        (SELECT CAST(date_trunc('month', min(invoice_date)) AS TIMESTAMP) FROM detail_rows),
        (SELECT CAST(date_trunc('month', max(invoice_date)) AS TIMESTAMP) FROM detail_rows),
        INTERVAL 1 MONTH) AS t(m)
),
countries AS (SELECT DISTINCT country FROM detail_rows),
r AS (
    SELECT c.country, m.month,
        (SELECT sum(amount) FROM detail_rows d WHERE d.country IS NOT DISTINCT FROM c.country AND d.invoice_date >= m.month AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS revenue,
        (SELECT sum(amount) FROM detail_rows d WHERE d.country IS NOT DISTINCT FROM c.country AND d.invoice_date >= m.month - INTERVAL 1 MONTH AND d.invoice_date < m.month) AS prior_month,
        (SELECT sum(amount) FROM detail_rows d WHERE d.country IS NOT DISTINCT FROM c.country AND d.invoice_date >= m.month - INTERVAL 2 MONTH AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS s3,
        (SELECT sum(amount) FROM detail_rows d WHERE d.country IS NOT DISTINCT FROM c.country AND d.invoice_date >= m.month - INTERVAL 11 MONTH AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS s12,
        (SELECT sum(amount) FROM detail_rows d WHERE d.country IS NOT DISTINCT FROM c.country AND d.invoice_date >= CAST(date_trunc('year', m.month) AS DATE) AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS ytd
    FROM countries c, months m
)
SELECT country, month, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(prior_month AS DECIMAL(28,2)) AS revenue_prior_month,
       CAST(CASE WHEN revenue IS NULL AND prior_month IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(prior_month, 0) END AS DECIMAL(29,2)) AS revenue_mom_change,
       CAST(s3 AS DOUBLE) / 3 AS revenue_ma3, CAST(s12 AS DECIMAL(28,2)) AS revenue_rolling_12m, CAST(ytd AS DECIMAL(28,2)) AS revenue_ytd
FROM r
