WITH days AS (
    SELECT CAST(d AS DATE) AS date FROM generate_series(
        (SELECT CAST(min(invoice_date) AS TIMESTAMP) FROM stg_invoices),
        (SELECT CAST(max(invoice_date) AS TIMESTAMP) FROM stg_invoices), INTERVAL 1 DAY) AS t(d)
)
SELECT date, year(date) AS year, quarter(date) AS quarter, 'Q' || quarter(date) || ' ' || year(date) AS quarter_label,
       month(date) AS month_number, strftime(date, '%B') AS month_name, strftime(date, '%b') AS month_short,
       strftime(date, '%b %Y') AS month_year, weekofyear(date) AS week_number, isodow(date) AS day_of_week,
       strftime(date, '%A') AS day_name, isodow(date) >= 6 AS is_weekend, isodow(date) < 6 AS is_weekday,
       year(date) = 2025 AND month(date) = 6 AS is_current_month, year(date) = 2025 AS is_current_year,
       year(date) = 2025 AND month(date) = 5 AS is_prior_month, year(date) = 2024 AND month(date) = 6 AS is_prior_year,
       year(date) * 100 + month(date) AS year_month_sort
FROM days
