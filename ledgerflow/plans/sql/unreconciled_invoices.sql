WITH paid AS (
    SELECT i.invoice_id, i.customer_id, i.amount, i.balance,
           coalesce((SELECT sum(applied_amount) FROM payment_links p WHERE p.invoice_id = i.invoice_id), 0) AS applied_amount
    FROM stg_invoices i
    WHERE i.invoice_id NOT IN (SELECT invoice_id FROM payment_links WHERE applied_amount IS NULL)
)
SELECT invoice_id, customer_id, amount, applied_amount, balance, balance - (amount - applied_amount) AS difference
FROM paid
WHERE balance + applied_amount <> amount
