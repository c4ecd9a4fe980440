WITH s AS (
    SELECT i.customer_id, c.display_name AS customer_name, c.country,
           date_trunc('month', i.invoice_date)::DATE AS revenue_month,
           CAST(sum(i.amount) AS DECIMAL(28,2)) AS total_revenue, count(*) AS invoice_count
    FROM stg_invoices i JOIN stg_customers c ON c.customer_id = i.customer_id
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM s ORDER BY revenue_month, customer_id LIMIT 5
