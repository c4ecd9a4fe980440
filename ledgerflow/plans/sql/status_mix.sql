SELECT status, count(*) AS invoice_count FROM stg_invoices GROUP BY status
