SELECT invoice_id, version, in_force_from, in_force_to, customer_id, invoice_date, due_date, amount, balance FROM version_rows
