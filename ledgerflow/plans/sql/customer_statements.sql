WITH entries AS (
    SELECT customer_id, invoice_date AS entry_date, 'Invoice' AS entry_type, invoice_id AS entry_id, amount FROM stg_invoices
    UNION ALL
    SELECT customer_id, payment_date, 'Payment', payment_id, -amount FROM stg_payments
)
SELECT e.customer_id, c.display_name AS customer_name, row_number() OVER lines AS line_number, entry_date, entry_type, entry_id, amount,
       CAST(sum(amount) OVER lines AS DECIMAL(28,2)) AS running_balance
FROM entries e JOIN stg_customers c ON c.customer_id = e.customer_id
WHERE entry_date <= DATE '2025-06-30'
WINDOW lines AS (PARTITION BY e.customer_id ORDER BY entry_date, entry_type, entry_id ROWS UNBOUNDED PRECEDING)
