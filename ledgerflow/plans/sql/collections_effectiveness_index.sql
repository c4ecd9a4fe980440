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
buckets AS (
    SELECT month_end,
           CASE WHEN month_end - due_date <= 0 THEN 'Current'
                WHEN month_end - due_date <= 30 THEN '1-30 Days'
                WHEN month_end - due_date <= 60 THEN '31-60 Days'
                WHEN month_end - due_date <= 90 THEN '61-90 Days'
                ELSE '90+ Days' END AS aging_bucket,
           balance
    FROM snap
),
ends AS (
    SELECT month_end, sum(balance) AS closing,
           sum(balance) FILTER (WHERE aging_bucket = 'Current') AS closing_current
    FROM buckets GROUP BY 1
),
billed AS (
    SELECT CAST(last_day(invoice_date) AS DATE) AS month_end, sum(amount) AS billed
    FROM detail_rows WHERE invoice_date <= DATE '2025-06-30' GROUP BY 1
),
months AS (
    SELECT coalesce(e.month_end, b.month_end) AS month_end, e.closing, e.closing_current, b.billed
    FROM ends e FULL OUTER JOIN billed b ON b.month_end = e.month_end
),
t AS (
    SELECT m.*, (SELECT p.closing FROM ends p WHERE p.month_end = CAST(last_day(m.month_end - INTERVAL 1 MONTH) AS DATE)) AS opening
    FROM months m
),
c AS (
    SELECT *,
           CASE WHEN opening IS NULL AND billed IS NULL THEN NULL ELSE coalesce(opening, 0) + coalesce(billed, 0) END AS inflow
    FROM t
),
d AS (
    SELECT *,
           CASE WHEN inflow IS NULL AND closing IS NULL THEN NULL ELSE coalesce(inflow, 0) - coalesce(closing, 0) END AS collected,
           CASE WHEN inflow IS NULL AND closing_current IS NULL THEN NULL ELSE coalesce(inflow, 0) - coalesce(closing_current, 0) END AS collectible
    FROM c
)
SELECT month_end, CAST(opening AS DECIMAL(28,2)) AS opening_receivables, CAST(billed AS DECIMAL(28,2)) AS billed,
       CAST(closing AS DECIMAL(28,2)) AS closing_receivables, CAST(closing_current AS DECIMAL(28,2)) AS closing_current,
       CAST(collected AS DECIMAL(30,2)) AS collected,
       CASE WHEN collectible IS NULL OR collectible = 0 OR collected IS NULL THEN NULL
            ELSE CAST(collected AS DOUBLE) / CAST(collectible AS DOUBLE) END AS cei
FROM d
