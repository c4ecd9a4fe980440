WITH fetched AS (
    SELECT fetch_id, fetched_at,
           CAST(date_trunc('month', CAST(timezone('UTC', fetched_at) AS DATE)) AS DATE) AS month,
           try_cast(try_cast(json_extract_string(
               CASE WHEN json_valid(body) THEN body END, '$.observations[-1].' || series || '.v') AS DECIMAL(12,6)) / 100 AS DECIMAL(5,4)) AS bank_rate
    FROM rate_payloads
),
latest AS (
    SELECT month, bank_rate FROM fetched WHERE bank_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
rates AS (
    SELECT coalesce(l.month, m.indicator_date) AS month, coalesce(l.bank_rate, m.bank_rate) AS bank_rate
    FROM macro_monthly m FULL JOIN latest l ON l.month = m.indicator_date
    WHERE coalesce(l.bank_rate, m.bank_rate) IS NOT NULL
),
late AS (
    SELECT i.invoice_id, i.customer_id, i.due_date, max(p.payment_date) AS until, i.amount AS owed
    FROM stg_invoices i JOIN payment_links p ON p.invoice_id = i.invoice_id
    WHERE i.balance = 0
    GROUP BY i.invoice_id, i.customer_id, i.due_date, i.amount
    HAVING max(p.payment_date) > i.due_date
    UNION ALL
    SELECT invoice_id, customer_id, due_date, DATE '2025-06-30', balance
    FROM stg_invoices WHERE status = 'Overdue' AND balance > 0
),
late_days AS (
    SELECT invoice_id, customer_id, owed, CAST(unnest(generate_series(due_date + 1, until, INTERVAL 1 DAY)) AS DATE) AS day
    FROM late
)
SELECT customer_id, count(DISTINCT invoice_id) AS late_invoice_count, count(*) AS late_days,
       sum(CAST(owed AS DOUBLE) * coalesce(r.bank_rate, 0.05) / 365) AS financing_cost
FROM late_days ASOF LEFT JOIN rates r ON late_days.day >= r.month
GROUP BY customer_id
