WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(
        (SELECT CAST(min(invoice_date) AS TIMESTAMP) FROM detail_rows),
        (SELECT CAST(max(invoice_date) AS TIMESTAMP) FROM detail_rows), INTERVAL 1 DAY) AS t(d)
),
daily AS (SELECT invoice_date, sum(amount) AS revenue FROM detail_rows GROUP BY 1),
r AS (
    SELECT x.day,
        (SELECT revenue FROM daily WHERE invoice_date = x.day) AS revenue,
        (SELECT revenue FROM daily WHERE invoice_date = CAST(x.day - INTERVAL 1 YEAR AS DATE)) AS prior
    FROM days x
),
c AS (SELECT *, CASE WHEN revenue IS NULL AND prior IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(prior, 0) END AS chg FROM r)
SELECT day, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(prior AS DECIMAL(28,2)) AS revenue_prior_year,
       CAST(chg AS DECIMAL(29,2)) AS revenue_yoy_change,
       CASE WHEN prior IS NULL OR prior = 0 OR chg IS NULL THEN NULL ELSE CAST(chg AS DOUBLE) / CAST(prior AS DOUBLE) END AS revenue_yoy_pct
FROM c
