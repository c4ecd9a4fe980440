WITH d AS (SELECT * FROM detail_rows WHERE invoice_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
a AS (
    SELECT CAST(sum(amount) FILTER (WHERE status IN ('Paid')) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(balance) FILTER (WHERE status IN ('Paid') AND balance > 0) AS DECIMAL(28,2)) AS outstanding_ar,
           CAST(sum(balance) FILTER (WHERE status = 'Overdue') AS DECIMAL(28,2)) AS overdue_amount,
           nullif(count(*) FILTER (WHERE status = 'Paid'), 0) AS paid_invoice_count,
           nullif(count(*) FILTER (WHERE status = 'Overdue'), 0) AS overdue_invoice_count,
           nullif(count(*) FILTER (WHERE status IN ('Paid')), 0) AS n
    FROM d
)
SELECT total_revenue, outstanding_ar, overdue_amount, paid_invoice_count, overdue_invoice_count,
       CAST(overdue_invoice_count AS DOUBLE) / n AS overdue_rate
FROM a
