SELECT min(invoice_date) AS min_invoice_date, max(invoice_date) AS max_invoice_date, count(*) AS invoice_count
FROM stg_invoices
