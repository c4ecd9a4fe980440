SELECT invoice_id,
       [CAST(amount AS DOUBLE), CAST(payment_terms_days AS DOUBLE), customer_avg_days_to_pay,
        customer_historical_overdue_rate, CAST(customer_invoice_count AS DOUBLE), CAST(invoice_month AS DOUBLE),
        CAST(invoice_quarter AS DOUBLE), CAST(bank_rate AS DOUBLE), CAST(cpi AS DOUBLE), CAST(sector_index AS DOUBLE),
        CAST(customer_current_balance AS DOUBLE), CAST(days_since_last_payment AS DOUBLE)] AS features
FROM feature_rows
WHERE payment_terms_days IS NOT NULL AND NOT isnan(customer_avg_days_to_pay)
  AND NOT isnan(customer_historical_overdue_rate)
