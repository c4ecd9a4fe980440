WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(
        (SELECT CAST(min(invoice_date) AS TIMESTAMP) FROM detail_rows),
        (SELECT CAST(max(invoice_date) AS TIMESTAMP) FROM detail_rows), INTERVAL 1 DAY) AS t(d)
),
owed AS (SELECT invoice_date, sum(balance) AS balance FROM detail_rows WHERE balance > 0 GROUP BY 1)
SELECT x.day,
    (SELECT balance FROM owed WHERE invoice_date = x.day) AS outstanding_ar,
    (SELECT sum(balance) FROM owed WHERE invoice_date BETWEEN CAST(date_trunc('month', x.day) AS DATE) AND x.day) AS ar_mtd,
    (SELECT sum(balance) FROM owed WHERE invoice_date BETWEEN CAST(date_trunc('quarter', x.day) AS DATE) AND x.day) AS ar_qtd,
    (SELECT sum(balance) FROM owed WHERE invoice_date BETWEEN CAST(date_trunc('year', x.day) AS DATE) AND x.day) AS ar_ytd
FROM days x
