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
)
, known AS (
    SELECT s.*, c.country FROM snap s JOIN stg_customers c ON c.customer_id = s.customer_id
)
SELECT country, month_end,
       CASE WHEN month_end - due_date <= 0 THEN 'Current'
            WHEN month_end - due_date <= 30 THEN '1-30 Days'
            WHEN month_end - due_date <= 60 THEN '31-60 Days'
            WHEN month_end - due_date <= 90 THEN '61-90 Days'
            ELSE '90+ Days' END AS aging_bucket,
       count(*) AS invoice_count, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
FROM known GROUP BY 1, 2, 3