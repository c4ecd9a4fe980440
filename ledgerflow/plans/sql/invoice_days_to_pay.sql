SELECT i.invoice_id, i.customer_id, i.invoice_date, i.due_date,
       max(p.payment_date) AS settled_date,
       CAST(max(p.payment_date) - i.invoice_date AS INTEGER) AS days_to_pay,
       CAST(max(p.payment_date) - i.due_date AS INTEGER) AS days_late,
       count(*) AS payment_count
FROM stg_invoices i JOIN payment_links p ON p.invoice_id = i.invoice_id
WHERE i.balance = 0
GROUP BY i.invoice_id, i.customer_id, i.invoice_date, i.due_date
