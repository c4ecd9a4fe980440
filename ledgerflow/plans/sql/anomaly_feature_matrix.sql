SELECT invoice_id, CAST(amount AS DOUBLE) AS amount,
       coalesce(CAST(payment_terms_days AS DOUBLE), 0.0) AS payment_terms_days,
       CASE WHEN isnan(customer_avg_days_to_pay) THEN 0.0 ELSE coalesce(customer_avg_days_to_pay, 0.0) END AS customer_avg_days_to_pay,
       CASE WHEN isnan(customer_historical_overdue_rate) THEN 0.0 ELSE coalesce(customer_historical_overdue_rate, 0.0) END AS customer_historical_overdue_rate,
       CAST(invoice_month AS DOUBLE) AS invoice_month
FROM feature_rows
WHERE invoice_date >= DATE '2025-06-30' - INTERVAL 600 DAY
