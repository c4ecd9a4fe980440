-- Staged customers, invoices and payments as of 2025-06-30: the current
-- version of each record (greatest SyncToken as an integer), typed, with
-- records that break the staged contract left out.
WITH
inv_current AS (
    SELECT * FROM invoice_records
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY coalesce(try_cast(SyncToken AS BIGINT), -1) DESC) = 1
),
inv_typed AS (
    SELECT Id AS invoice_id,
           coalesce(CustomerRef.value, '') AS customer_id,
           CAST(try_strptime(TxnDate, '%Y-%m-%d') AS DATE) AS invoice_date,
           CAST(try_strptime(DueDate, '%Y-%m-%d') AS DATE) AS due_date,
           DueDate AS due_raw,
           try_cast(TotalAmt AS DECIMAL(18,2)) AS amount,
           Balance AS balance_raw,
           coalesce(try_cast(Balance AS DECIMAL(18,2)), 0) AS balance
    FROM inv_current
),
stg_invoices AS (
    SELECT invoice_id, customer_id, invoice_date, due_date, amount, balance,
           CASE WHEN balance = 0 THEN 'Paid'
                WHEN due_date IS NULL OR due_date >= DATE '2025-06-30' THEN 'Open'
                ELSE 'Overdue' END AS status
    FROM inv_typed
    WHERE invoice_date IS NOT NULL
      AND (due_raw IS NULL OR due_date IS NOT NULL)
      AND length(invoice_id) <= 50 AND length(customer_id) <= 50
      AND amount IS NOT NULL
      AND (balance_raw IS NULL OR try_cast(balance_raw AS DECIMAL(18,2)) IS NOT NULL)
),
cust_current AS (
    SELECT * FROM customer_records
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY coalesce(try_cast(SyncToken AS BIGINT), -1) DESC) = 1
),
stg_customers AS (
    SELECT Id AS customer_id,
           coalesce(DisplayName, '') AS display_name,
           PrimaryEmailAddr.Address AS email,
           BillAddr.City AS city,
           BillAddr.Country AS country,
           coalesce(try_cast(Balance AS DECIMAL(18,2)), 0) AS balance,
           CAST(try_strptime(substr(MetaData.CreateTime, 1, 10), '%Y-%m-%d') AS DATE) AS created_date
    FROM cust_current
    WHERE length(Id) <= 50
      AND length(coalesce(DisplayName, '')) <= 200
      AND coalesce(length(PrimaryEmailAddr.Address), 0) <= 200
      AND coalesce(length(BillAddr.City), 0) <= 100
      AND coalesce(length(BillAddr.Country), 0) <= 100
      AND (Balance IS NULL OR try_cast(Balance AS DECIMAL(18,2)) IS NOT NULL)
),
pay_current AS (
    SELECT * FROM payment_records
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY coalesce(try_cast(SyncToken AS BIGINT), -1) DESC) = 1
),
stg_payments AS (
    SELECT Id AS payment_id,
           coalesce(CustomerRef.value, '') AS customer_id,
           CAST(try_strptime(TxnDate, '%Y-%m-%d') AS DATE) AS payment_date,
           try_cast(TotalAmt AS DECIMAL(18,2)) AS amount,
           PaymentMethodRef.name AS payment_method
    FROM pay_current
    WHERE try_strptime(TxnDate, '%Y-%m-%d') IS NOT NULL
      AND length(Id) <= 50 AND length(coalesce(CustomerRef.value, '')) <= 50
      AND coalesce(length(PaymentMethodRef.name), 0) <= 50
      AND try_cast(TotalAmt AS DECIMAL(18,2)) IS NOT NULL
),
ar_aging_rows AS (
    SELECT i.invoice_id, i.customer_id, c.display_name AS customer_name, c.country,
           i.invoice_date, i.due_date, i.amount, i.balance,
           CAST(DATE '2025-06-30' - i.due_date AS INTEGER) AS days_past_due,
           CASE WHEN DATE '2025-06-30' - i.due_date <= 0 THEN 'Current'
                WHEN DATE '2025-06-30' - i.due_date <= 30 THEN '1-30 Days'
                WHEN DATE '2025-06-30' - i.due_date <= 60 THEN '31-60 Days'
                WHEN DATE '2025-06-30' - i.due_date <= 90 THEN '61-90 Days'
                ELSE '90+ Days' END AS aging_bucket
    FROM stg_invoices i JOIN stg_customers c ON c.customer_id = i.customer_id
    WHERE i.balance > 0
),
detail_rows AS (
    SELECT i.invoice_id, i.customer_id, c.display_name AS customer_name, c.country,
           i.invoice_date, i.due_date, i.amount, i.balance,
           CAST(DATE '2025-06-30' - i.due_date AS INTEGER) AS days_past_due,
           CASE WHEN i.balance = 0 THEN 'Current'
                WHEN DATE '2025-06-30' - i.due_date <= 0 THEN 'Current'
                WHEN DATE '2025-06-30' - i.due_date <= 30 THEN '1-30 Days'
                WHEN DATE '2025-06-30' - i.due_date <= 60 THEN '31-60 Days'
                WHEN DATE '2025-06-30' - i.due_date <= 90 THEN '61-90 Days'
                ELSE '90+ Days' END AS aging_bucket,
           i.status
    FROM stg_invoices i JOIN stg_customers c ON c.customer_id = i.customer_id
),
history_pairs AS (
    SELECT i.customer_id, i.invoice_id, i.invoice_date, i.balance, i.status, p.payment_date
    FROM stg_invoices i LEFT JOIN stg_payments p ON p.customer_id = i.customer_id
),
history_ref AS (
    SELECT customer_id,
           avg(CAST(payment_date - invoice_date AS DOUBLE)) AS avg_days_to_pay,
           avg(CASE WHEN status = 'Overdue' THEN 1.0 ELSE 0.0 END) AS historical_overdue_rate,
           count(*) AS invoice_count,
           CAST(sum(balance) AS DECIMAL(38,2)) AS current_balance,
           CAST(DATE '2025-06-30' - max(payment_date) AS INTEGER) AS days_since_last_payment
    FROM history_pairs GROUP BY customer_id
),
feature_rows AS (
    SELECT i.invoice_id, i.customer_id, i.invoice_date, i.due_date, i.amount, i.balance, i.status,
           CAST(i.due_date - i.invoice_date AS INTEGER) AS payment_terms_days,
           month(i.invoice_date) AS invoice_month,
           quarter(i.invoice_date) AS invoice_quarter,
           coalesce(h.avg_days_to_pay, 0.0) AS customer_avg_days_to_pay,
           coalesce(h.historical_overdue_rate, 0.0) AS customer_historical_overdue_rate,
           coalesce(h.invoice_count, 0) AS customer_invoice_count,
           CAST(coalesce(h.current_balance, 0) AS DECIMAL(38,2)) AS customer_current_balance,
           coalesce(h.days_since_last_payment, 999) AS days_since_last_payment,
           CAST(coalesce(m.bank_rate, 0) AS DECIMAL(5,4)) AS bank_rate,
           CAST(coalesce(m.cpi, 0) AS DECIMAL(6,2)) AS cpi,
           CAST(coalesce(m.sector_index, 0) AS DECIMAL(8,2)) AS sector_index
    FROM stg_invoices i
    LEFT JOIN history_ref h ON h.customer_id = i.customer_id
    LEFT JOIN macro_monthly m ON m.indicator_date = CAST(date_trunc('month', i.invoice_date) AS DATE)
),
training_set AS (
    SELECT invoice_id,
           CAST(amount AS DOUBLE) AS amount, CAST(payment_terms_days AS DOUBLE) AS payment_terms_days,
           CAST(customer_avg_days_to_pay AS DOUBLE) AS customer_avg_days_to_pay,
           CAST(customer_historical_overdue_rate AS DOUBLE) AS customer_historical_overdue_rate,
           CAST(customer_invoice_count AS DOUBLE) AS customer_invoice_count,
           CAST(invoice_month AS DOUBLE) AS invoice_month, CAST(invoice_quarter AS DOUBLE) AS invoice_quarter,
           CAST(bank_rate AS DOUBLE) AS bank_rate, CAST(cpi AS DOUBLE) AS cpi, CAST(sector_index AS DOUBLE) AS sector_index,
           CAST(customer_current_balance AS DOUBLE) AS customer_current_balance,
           CAST(days_since_last_payment AS DOUBLE) AS days_since_last_payment,
           CASE WHEN status = 'Overdue' THEN 1 ELSE 0 END AS label
    FROM feature_rows
    WHERE invoice_date < DATE '2025-06-30' - INTERVAL 90 DAY AND status IN ('Paid', 'Overdue')
),
latest_macro_row AS (
    SELECT coalesce((SELECT CAST(bank_rate AS DOUBLE) FROM macro_monthly WHERE bank_rate IS NOT NULL ORDER BY indicator_date DESC LIMIT 1), 0.05) AS bank_rate,
           coalesce((SELECT CAST(cpi AS DOUBLE) FROM macro_monthly WHERE cpi IS NOT NULL ORDER BY indicator_date DESC LIMIT 1), 150.0) AS cpi,
           coalesce((SELECT CAST(sector_index AS DOUBLE) FROM macro_monthly WHERE sector_index IS NOT NULL ORDER BY indicator_date DESC LIMIT 1), 100.0) AS sector_index
),
stand_in_predictions AS (
    SELECT f.invoice_id, f.customer_id, f.balance,
           CAST(((CAST(f.invoice_id AS BIGINT) * 37) % 100) / 100.0 AS DECIMAL(5,4)) AS p
    FROM feature_rows f WHERE f.status IN ('Open', 'Overdue')
),
prediction_rows AS (
    SELECT invoice_id, customer_id, p AS overdue_probability,
           CASE WHEN p < 0.30 THEN 'Low' WHEN p < 0.60 THEN 'Medium' ELSE 'High' END AS risk_tier,
           CASE WHEN p > 0.30 THEN CAST(floor(60 * p) AS INTEGER) ELSE 0 END AS estimated_delay_days,
           CAST(round_even(CAST(balance AS DECIMAL(18,2)) * CAST((SELECT bank_rate FROM latest_macro_row) AS DECIMAL(12,8)) / 365, 2) AS DECIMAL(10,2)) AS implicit_cost_at_current_rate
    FROM stand_in_predictions
),
fact_rows AS (
    SELECT d.invoice_id, d.customer_id, d.customer_name, d.invoice_date, d.status, d.balance, d.aging_bucket,
           p.overdue_probability, p.risk_tier, p.estimated_delay_days, p.implicit_cost_at_current_rate
    FROM detail_rows d LEFT JOIN prediction_rows p ON p.invoice_id = d.invoice_id
),
account_rows AS (
    SELECT * FROM (
        SELECT nullif(trim(gl_account), '') AS gl_account,
               nullif(trim(account_name), '') AS account_name,
               nullif(trim(fs_line_item), '') AS fs_line_item,
               nullif(trim(statement), '') AS statement,
               nullif(trim(section), '') AS section,
               nullif(trim(subsection), '') AS subsection,
               try_cast(nullif(trim(display_order), '') AS INTEGER) AS display_order,
               nullif(trim(sign), '') AS sign,
               CASE WHEN lower(trim(is_working_capital)) IN ('true', '1', 'yes') THEN true
                    WHEN lower(trim(is_working_capital)) IN ('false', '0') OR nullif(trim(is_working_capital), '') IS NULL THEN false END AS is_working_capital,
               CASE WHEN lower(trim(is_non_cash)) IN ('true', '1', 'yes') THEN true
                    WHEN lower(trim(is_non_cash)) IN ('false', '0') OR nullif(trim(is_non_cash), '') IS NULL THEN false END AS is_non_cash,
               coalesce(nullif(trim(cash_flow_category), ''), 'N/A') AS cash_flow_category,
               CASE WHEN lower(trim(is_kpi_numerator)) IN ('true', '1', 'yes') THEN true
                    WHEN lower(trim(is_kpi_numerator)) IN ('false', '0') OR nullif(trim(is_kpi_numerator), '') IS NULL THEN false END AS is_kpi_numerator,
               CASE WHEN lower(trim(is_kpi_denominator)) IN ('true', '1', 'yes') THEN true
                    WHEN lower(trim(is_kpi_denominator)) IN ('false', '0') OR nullif(trim(is_kpi_denominator), '') IS NULL THEN false END AS is_kpi_denominator,
               nullif(trim(benchmark_sector), '') AS benchmark_sector,
               count(*) OVER (PARTITION BY nullif(trim(gl_account), '')) AS n_code
        FROM account_map
    ) a
    WHERE n_code = 1 AND gl_account IS NOT NULL AND account_name IS NOT NULL AND fs_line_item IS NOT NULL
      AND statement IS NOT NULL AND section IS NOT NULL AND display_order IS NOT NULL AND sign IS NOT NULL
      AND is_working_capital IS NOT NULL AND is_non_cash IS NOT NULL
      AND is_kpi_numerator IS NOT NULL AND is_kpi_denominator IS NOT NULL
),
link_lines AS (
    SELECT p.Id AS payment_id, u.line.Amount AS amount,
           list_distinct(list_transform(list_filter(u.line.LinkedTxn, lambda t: t.TxnType = 'Invoice' AND t.TxnId IS NOT NULL), lambda t: t.TxnId)) AS invoice_ids
    FROM pay_current p, unnest(p.Line) AS u(line)
),
payment_links AS (
    SELECT l.payment_id, i.invoice_id, s.payment_date,
           CASE WHEN bool_and(l.amount IS NOT NULL AND len(l.invoice_ids) = 1)
                THEN CAST(sum(CAST(l.amount AS DECIMAL(28,6))) AS DECIMAL(18,2)) END AS applied_amount
    FROM link_lines l, unnest(l.invoice_ids) AS i(invoice_id), stg_payments s
    WHERE s.payment_id = l.payment_id
    GROUP BY l.payment_id, i.invoice_id, s.payment_date
),
landed_versions AS (
    SELECT Id, coalesce(try_cast(SyncToken AS BIGINT), -1) AS version, min(extracted_at) AS in_force_from,
           any_value(struct_pack(c := CustomerRef.value, d := TxnDate, due := DueDate, a := TotalAmt, b := Balance)) AS r
    FROM invoice_records GROUP BY ALL
),
version_periods AS (
    SELECT Id AS invoice_id, version, in_force_from,
           min(in_force_from) OVER (PARTITION BY Id ORDER BY version DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS in_force_to,
           coalesce(r.c, '') AS customer_id,
           CAST(try_strptime(r.d, '%Y-%m-%d') AS DATE) AS invoice_date, CAST(try_strptime(r.due, '%Y-%m-%d') AS DATE) AS due_date, r.due AS due_raw,
           try_cast(r.a AS DECIMAL(18,2)) AS amount, coalesce(try_cast(r.b AS DECIMAL(18,2)), 0) AS balance, r.b AS balance_raw
    FROM landed_versions
),
version_rows AS (
    SELECT invoice_id, version, in_force_from, in_force_to, customer_id, invoice_date, due_date, amount, balance
    FROM version_periods
    WHERE (in_force_to IS NULL OR in_force_to > in_force_from)
      AND invoice_date IS NOT NULL AND (due_raw IS NULL OR due_date IS NOT NULL) AND amount IS NOT NULL
      AND length(invoice_id) <= 50 AND length(customer_id) <= 50
      AND (balance_raw IS NULL OR try_cast(balance_raw AS DECIMAL(18,2)) IS NOT NULL)
)
