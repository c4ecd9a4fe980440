WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(
        (SELECT CAST(date_trunc('month', min(invoice_date)) AS TIMESTAMP) FROM detail_rows),
        (SELECT CAST(date_trunc('month', max(invoice_date)) AS TIMESTAMP) FROM detail_rows),
        INTERVAL 1 MONTH) AS t(m)
),
r AS (
    SELECT m.month,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= m.month AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS revenue,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= m.month - INTERVAL 1 MONTH AND d.invoice_date < m.month) AS prior_month
    FROM months m
),
p AS (
    SELECT month, CASE WHEN prior_month IS NULL OR prior_month = 0 THEN NULL
                       ELSE CAST(coalesce(revenue, 0) - prior_month AS DOUBLE) / CAST(prior_month AS DOUBLE) END AS pct
    FROM r
)
SELECT month, pct AS revenue_mom_pct,
       CASE WHEN pct > 0.05 THEN '▲ Growing — up ' || printf('%.1f', round(abs(pct) * 100, 1)) || '% vs last month'
            WHEN pct < -0.05 THEN '▼ Declining — down ' || printf('%.1f', round(abs(pct) * 100, 1)) || '% vs last month'
            ELSE '→ Stable — revenue flat vs last month' END AS insight
FROM p
