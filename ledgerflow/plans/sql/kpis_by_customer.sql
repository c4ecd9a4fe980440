WITH a AS (
    SELECT customer_id, customer_name,
           CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(balance) FILTER (WHERE balance > 0) AS DECIMAL(28,2)) AS outstanding_ar,
           CAST(sum(balance) FILTER (WHERE status = 'Overdue') AS DECIMAL(28,2)) AS overdue_amount,
           nullif(count(*), 0) AS invoice_count,
           nullif(count(*) FILTER (WHERE status = 'Overdue'), 0) AS overdue_n
    FROM detail_rows GROUP BY 1, 2
)
SELECT customer_id, customer_name, total_revenue, outstanding_ar, overdue_amount, invoice_count,
       CAST(overdue_n AS DOUBLE) / invoice_count AS overdue_rate,
       CASE WHEN total_revenue = 0 THEN NULL ELSE CAST(outstanding_ar AS DOUBLE) / CAST(total_revenue AS DOUBLE) * 365 END AS dso,
       CASE WHEN total_revenue IS NULL OR total_revenue = 0 THEN NULL
            ELSE CAST(coalesce(total_revenue, 0) - coalesce(outstanding_ar, 0) AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS collection_rate
FROM a
