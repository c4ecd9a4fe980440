SELECT invoice_id, customer_id, balance,
       CAST(amount AS DOUBLE) AS amount, CAST(payment_terms_days AS DOUBLE) AS payment_terms_days,
       CAST(customer_avg_days_to_pay AS DOUBLE) AS customer_avg_days_to_pay,
       CAST(customer_historical_overdue_rate AS DOUBLE) AS customer_historical_overdue_rate,
       CAST(customer_invoice_count AS DOUBLE) AS customer_invoice_count,
       CAST(invoice_month AS DOUBLE) AS invoice_month, CAST(invoice_quarter AS DOUBLE) AS invoice_quarter,
       CAST(bank_rate AS DOUBLE) AS bank_rate, CAST(cpi AS DOUBLE) AS cpi, CAST(sector_index AS DOUBLE) AS sector_index,
       CAST(customer_current_balance AS DOUBLE) AS customer_current_balance,
       CAST(days_since_last_payment AS DOUBLE) AS days_since_last_payment
FROM feature_rows WHERE status IN ('Open', 'Overdue')
