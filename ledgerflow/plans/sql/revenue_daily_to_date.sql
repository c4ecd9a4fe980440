WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(
        (SELECT CAST(min(invoice_date) AS TIMESTAMP) FROM detail_rows),
        (SELECT CAST(max(invoice_date) AS TIMESTAMP) FROM detail_rows), INTERVAL 1 DAY) AS t(d)
),
daily AS (SELECT invoice_date, sum(amount) AS revenue FROM detail_rows GROUP BY 1)
SELECT x.day,
    CAST((SELECT revenue FROM daily WHERE invoice_date = x.day) AS DECIMAL(28,2)) AS revenue,
    CAST((SELECT sum(revenue) FROM daily WHERE invoice_date BETWEEN CAST(date_trunc('month', x.day) AS DATE) AND x.day) AS DECIMAL(28,2)) AS revenue_mtd,
    CAST((SELECT sum(revenue) FROM daily WHERE invoice_date BETWEEN CAST(date_trunc('quarter', x.day) AS DATE) AND x.day) AS DECIMAL(28,2)) AS revenue_qtd,
    CAST((SELECT sum(revenue) FROM daily WHERE invoice_date BETWEEN CAST(date_trunc('year', x.day) AS DATE) AND x.day) AS DECIMAL(28,2)) AS revenue_ytd
FROM days x
