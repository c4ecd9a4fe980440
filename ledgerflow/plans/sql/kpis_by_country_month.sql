WITH a AS (
    SELECT country, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(balance) FILTER (WHERE balance > 0) AS DECIMAL(28,2)) AS outstanding_ar,
           nullif(count(DISTINCT customer_id), 0) AS active_customers,
           CAST(sum(balance) FILTER (WHERE status = 'Overdue') AS DECIMAL(28,2)) AS overdue_amount,
           nullif(count(*) FILTER (WHERE status = 'Paid'), 0) AS paid_invoice_count,
           nullif(count(*) FILTER (WHERE status = 'Open'), 0) AS open_invoice_count,
           nullif(count(*) FILTER (WHERE status = 'Overdue'), 0) AS overdue_invoice_count,
           nullif(count(*), 0) AS n
    FROM detail_rows GROUP BY 1, 2
)
SELECT country, month, total_revenue, outstanding_ar,
       CASE WHEN total_revenue IS NULL OR total_revenue = 0 THEN NULL
            ELSE CAST(coalesce(total_revenue, 0) - coalesce(outstanding_ar, 0) AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS collection_rate,
       active_customers, overdue_amount, paid_invoice_count, open_invoice_count, overdue_invoice_count,
       CAST(overdue_invoice_count AS DOUBLE) / n AS overdue_rate,
       CASE WHEN total_revenue = 0 THEN NULL ELSE CAST(outstanding_ar AS DOUBLE) / CAST(total_revenue AS DOUBLE) * 365 END AS dso,
       CASE WHEN total_revenue IS NULL OR total_revenue = 0 THEN NULL
            ELSE CAST(coalesce(total_revenue, 0) - coalesce(overdue_amount, 0) AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS gross_margin_proxy,
       CAST(paid_invoice_count AS DOUBLE) / n AS collection_efficiency,
       CAST(total_revenue AS DOUBLE) / n AS average_invoice_value,
       CAST(total_revenue AS DOUBLE) / active_customers AS revenue_per_customer
FROM a
