SELECT 'stg_customers' AS table_name, count(*) AS rows_written FROM stg_customers
UNION ALL SELECT 'stg_invoices', count(*) FROM stg_invoices
UNION ALL SELECT 'stg_payments', count(*) FROM stg_payments
UNION ALL SELECT 'macro_indicators', CASE WHEN EXISTS (
    SELECT 1 FROM rate_payloads
    WHERE CAST(date_trunc('month', CAST(timezone('UTC', fetched_at) AS DATE)) AS DATE) = DATE '2025-06-01'
      AND CAST(timezone('UTC', fetched_at) AS DATE) <= DATE '2025-06-30'
      AND try_cast(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.observations[-1].' || series || '.v') AS DECIMAL(12,6)) IS NOT NULL
) THEN 1 ELSE 0 END
