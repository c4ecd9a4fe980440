SELECT date_trunc('month', payment_date)::DATE AS payment_month, payment_method,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_received, count(*) AS payment_count
FROM stg_payments GROUP BY 1, 2
