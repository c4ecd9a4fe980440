SELECT invoice_id, customer_id, invoice_date, due_date, amount, balance, status FROM stg_invoices
