SELECT payment_id, invoice_id, payment_date, applied_amount FROM payment_links
