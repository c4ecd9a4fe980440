SELECT payment_id, customer_id, payment_date, amount, payment_method FROM stg_payments
