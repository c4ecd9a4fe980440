SELECT * FROM ar_aging_rows ORDER BY days_past_due DESC NULLS LAST, invoice_id LIMIT 5
