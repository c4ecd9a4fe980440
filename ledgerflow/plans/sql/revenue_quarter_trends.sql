WITH qs AS (
    SELECT CAST(q AS DATE) AS quarter_start FROM generate_series(
        (SELECT CAST(date_trunc('quarter', min(invoice_date)) AS TIMESTAMP) FROM detail_rows),
        (SELECT CAST(date_trunc('quarter', max(invoice_date)) AS TIMESTAMP) FROM detail_rows),
        INTERVAL 3 MONTH) AS t(q)
),
r AS (
    SELECT q.quarter_start,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= q.quarter_start AND d.invoice_date < q.quarter_start + INTERVAL 3 MONTH) AS revenue,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= q.quarter_start - INTERVAL 3 MONTH AND d.invoice_date < q.quarter_start) AS prior_q,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= q.quarter_start - INTERVAL 12 MONTH AND d.invoice_date < q.quarter_start - INTERVAL 9 MONTH) AS prior_y,
        (SELECT sum(amount) FROM detail_rows d WHERE d.invoice_date >= CAST(date_trunc('year', q.quarter_start) AS DATE) AND d.invoice_date < q.quarter_start + INTERVAL 3 MONTH) AS ytd
    FROM qs q
),
c AS (SELECT *, CASE WHEN revenue IS NULL AND prior_q IS NULL THEN NULL ELSE coalesce(revenue, 0) - coalesce(prior_q, 0) END AS qoq FROM r)
SELECT quarter_start, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(prior_q AS DECIMAL(28,2)) AS revenue_prior_quarter,
       CAST(qoq AS DECIMAL(29,2)) AS revenue_qoq_change,
       CASE WHEN prior_q IS NULL OR prior_q = 0 OR qoq IS NULL THEN NULL ELSE CAST(qoq AS DOUBLE) / CAST(prior_q AS DOUBLE) END AS revenue_qoq_pct,
       CAST(prior_y AS DECIMAL(28,2)) AS revenue_prior_year, CAST(ytd AS DECIMAL(28,2)) AS revenue_ytd
FROM c
