WITH months AS (
    SELECT CAST(m AS DATE) AS month FROM generate_series(
        (SELECT CAST(date_trunc('month', min(invoice_date)) AS TIMESTAMP) FROM detail_rows),
        (SELECT CAST(date_trunc('month', max(invoice_date)) AS TIMESTAMP) FROM detail_rows),
        INTERVAL 1 MONTH) AS t(m)
),
r AS (
    SELECT m.month,
        (SELECT sum(balance) FROM detail_rows d WHERE balance > 0 AND d.invoice_date >= m.month AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS ar,
        (SELECT sum(balance) FROM detail_rows d WHERE balance > 0 AND d.invoice_date >= m.month - INTERVAL 1 MONTH AND d.invoice_date < m.month) AS ar_pm,
        (SELECT sum(balance) FROM detail_rows d WHERE balance > 0 AND d.invoice_date >= m.month - INTERVAL 12 MONTH AND d.invoice_date < m.month - INTERVAL 11 MONTH) AS ar_py,
        (SELECT sum(balance) FROM detail_rows d WHERE balance > 0 AND d.invoice_date >= CAST(date_trunc('quarter', m.month) AS DATE) AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS ar_qtd,
        (SELECT sum(balance) FROM detail_rows d WHERE balance > 0 AND d.invoice_date >= CAST(date_trunc('year', m.month) AS DATE) AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS ar_ytd,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= m.month AND d.invoice_date < m.month + INTERVAL 1 MONTH) AS revenue
    FROM months m
),
c AS (SELECT *, CASE WHEN ar IS NULL AND ar_pm IS NULL THEN NULL ELSE (coalesce(ar, 0) + coalesce(ar_pm, 0)) / 2.0 END AS avg_ar FROM r)
SELECT month, CAST(ar AS DECIMAL(28,2)) AS outstanding_ar, CAST(ar_pm AS DECIMAL(28,2)) AS ar_prior_month,
       CAST(ar_py AS DECIMAL(28,2)) AS ar_prior_year, CAST(ar_qtd AS DECIMAL(28,2)) AS ar_qtd, CAST(ar_ytd AS DECIMAL(28,2)) AS ar_ytd,
       CASE WHEN avg_ar IS NULL OR avg_ar = 0 OR revenue IS NULL THEN NULL ELSE CAST(revenue AS DOUBLE) / CAST(avg_ar AS DOUBLE) END AS ar_turnover
FROM c
