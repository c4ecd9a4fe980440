WITH m AS (
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
           coalesce(nullif(lower(trim(payment_method)), ''), 'unspecified') AS method,
           CAST(sum(amount) AS DECIMAL(28,2)) AS total_received, count(*) AS payment_count
    FROM stg_payments GROUP BY 1, 2
)
SELECT payment_month,
       array_to_string(list_transform(string_split(method, ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS payment_method,
       total_received, payment_count,
       CAST(total_received AS DOUBLE) / CAST(sum(total_received) OVER (PARTITION BY payment_month) AS DOUBLE) AS share_of_month
FROM m
