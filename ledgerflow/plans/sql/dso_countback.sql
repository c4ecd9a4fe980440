WITH versions AS (
    SELECT DISTINCT ON (Id, coalesce(try_cast(SyncToken AS BIGINT), -1))
           Id AS invoice_id, coalesce(try_cast(SyncToken AS BIGINT), -1) AS v,
           CAST(try_strptime(substr(MetaData.LastUpdatedTime, 1, 10), '%Y-%m-%d') AS DATE) AS valid_from,
           CAST(try_strptime(TxnDate, '%Y-%m-%d') AS DATE) AS invoice_date,
           CAST(try_strptime(DueDate, '%Y-%m-%d') AS DATE) AS due_date,
           coalesce(CustomerRef.value, '') AS customer_id,
           coalesce(try_cast(Balance AS DECIMAL(18,2)), 0) AS balance
    FROM invoice_records
),
intervals AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY invoice_id ORDER BY v) AS valid_to FROM versions
),
month_ends AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end FROM generate_series(
        (SELECT CAST(date_trunc('month', min(valid_from)) AS TIMESTAMP) FROM versions),
        TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) AS t(m)
),
snap AS (
    SELECT m.month_end, i.* FROM month_ends m JOIN intervals i
      ON i.valid_from <= m.month_end AND (i.valid_to IS NULL OR m.month_end < i.valid_to)
    WHERE m.month_end <= DATE '2025-06-30' AND i.balance > 0 AND i.invoice_date IS NOT NULL
      AND i.invoice_date <= m.month_end
      AND i.customer_id IN (SELECT customer_id FROM stg_customers)
),
ends AS (SELECT month_end, sum(balance) AS closing FROM snap GROUP BY 1),
billed_m AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS m, sum(amount) AS billed
    FROM detail_rows WHERE invoice_date <= DATE '2025-06-30' GROUP BY 1
),
spine AS (
    SELECT CAST(x AS DATE) AS m FROM generate_series(
        (SELECT CAST(min(m) AS TIMESTAMP) FROM billed_m), (SELECT CAST(max(m) AS TIMESTAMP) FROM billed_m), INTERVAL 1 MONTH) AS t(x)
),
months AS (
    SELECT s.m, CAST(last_day(s.m) AS DATE) AS month_end, b.billed,
           coalesce(CAST(b.billed AS DOUBLE), 0) AS b, CAST(day(last_day(s.m)) AS DOUBLE) AS d
    FROM spine s LEFT JOIN billed_m b ON b.m = s.m
),
targets AS (
    SELECT mo.month_end, mo.billed, e.closing, coalesce(CAST(e.closing AS DOUBLE), 0) AS r
    FROM months mo LEFT JOIN ends e ON e.month_end = mo.month_end
),
walk AS (
    SELECT t.month_end, t.r, p.m, p.b, p.d,
           sum(p.b) OVER (PARTITION BY t.month_end ORDER BY p.m DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(p.d) OVER (PARTITION BY t.month_end ORDER BY p.m DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS days_before
    FROM targets t JOIN months p ON p.month_end <= t.month_end
),
cover AS (
    SELECT month_end, coalesce(days_before, 0) + d * (r - (cum - b)) / b AS dso
    FROM walk WHERE cum >= r AND b > 0
    QUALIFY row_number() OVER (PARTITION BY month_end ORDER BY m DESC) = 1
)
SELECT t.month_end, CAST(t.closing AS DECIMAL(28,2)) AS closing_receivables, CAST(t.billed AS DECIMAL(28,2)) AS billed,
       CASE WHEN t.r <= 0 THEN 0.0 ELSE c.dso END AS dso_countback
FROM targets t LEFT JOIN cover c ON c.month_end = t.month_end
