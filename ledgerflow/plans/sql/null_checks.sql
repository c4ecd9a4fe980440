SELECT 'customer_display_name' AS check_name, count(*) FILTER (WHERE coalesce(trim(display_name), '') = '') AS issue_count FROM stg_customers
UNION ALL
SELECT 'invoice_customer_id', count(*) FILTER (WHERE coalesce(customer_id, '') = '') FROM stg_invoices
UNION ALL
SELECT 'invoice_status', count(*) FILTER (WHERE status IS NULL) FROM stg_invoices
UNION ALL
SELECT 'payment_amount', count(*) FILTER (WHERE amount IS NULL) FROM stg_payments
