WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(
        (SELECT CAST(date_trunc('month', min(invoice_date)) AS TIMESTAMP) FROM detail_rows),
        (SELECT CAST(date_trunc('month', max(invoice_date)) AS TIMESTAMP) FROM detail_rows),
        INTERVAL 1 MONTH) AS t(m)
),
r AS (
    SELECT m.month,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= m.month AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS revenue,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= m.month - INTERVAL 1 MONTH AND d.invoice_date < m.month) AS prior_month,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= CAST(date_trunc('quarter', m.month) AS DATE) - INTERVAL 3 MONTH
                                                 AND d.invoice_date < CAST(date_trunc('quarter', m.month) AS DATE)) AS prior_quarter,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= m.month - INTERVAL 12 MONTH AND d.invoice_date < m.month - INTERVAL 11 MONTH) AS prior_year,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= m.month - INTERVAL 2 MONTH AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS s3,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= m.month - INTERVAL 5 MONTH AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS s6,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= m.month - INTERVAL 11 MONTH AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS s12,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= CAST(date_trunc('quarter', m.month) AS DATE) AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS qtd,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= CAST(date_trunc('year', m.month) AS DATE) AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS ytd
    FROM months m
),
c AS (
    SELECT *,
        CASE WHEN revenue IS NULL AND prior_month IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(prior_month, 0) END AS mom,
        CASE WHEN revenue IS NULL AND prior_year IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(prior_year, 0) END AS yoy
    FROM r
)
SELECT month,
       CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(prior_month AS DECIMAL(28,2)) AS revenue_prior_month,
       CAST(mom AS DECIMAL(29,2)) AS revenue_mom_change,
       CASE WHEN prior_month IS NULL OR prior_month = 0 OR mom IS NULL THEN NULL ELSE CAST(mom AS DOUBLE) / CAST(prior_month AS DOUBLE) END AS revenue_mom_pct,
       CAST(prior_quarter AS DECIMAL(28,2)) AS revenue_prior_quarter,
       CAST(prior_year AS DECIMAL(28,2)) AS revenue_prior_year,
       CAST(yoy AS DECIMAL(29,2)) AS revenue_yoy_change,
       CASE WHEN prior_year IS NULL OR prior_year = 0 OR yoy IS NULL THEN NULL ELSE CAST(yoy AS DOUBLE) / CAST(prior_year AS DOUBLE) END AS revenue_yoy_pct,
       CAST(s3 AS DOUBLE) / 3 AS revenue_ma3,
       CAST(s6 AS DOUBLE) / 6 AS revenue_ma6,
       CAST(s12 AS DECIMAL(28,2)) AS revenue_rolling_12m,
       CAST(qtd AS DECIMAL(28,2)) AS revenue_qtd,
       CAST(ytd AS DECIMAL(28,2)) AS revenue_ytd,
       CASE WHEN mom > 0 THEN 'Growing' WHEN mom < 0 THEN 'Declining' ELSE 'Flat' END AS revenue_growth_flag,
       CASE WHEN mom > 0 THEN '▲' WHEN mom < 0 THEN '▼' ELSE '—' END AS revenue_trend_arrow
FROM c
