--standalone: freshness and size of each landed record set
SELECT 'customer_records' AS table_name, max(extracted_at) AS latest_extracted_at, count(*) AS landed_rows,
       count(DISTINCT Id) AS current_records, max(CAST(try_strptime(substr(MetaData.LastUpdatedTime, 1, 10), '%Y-%m-%d') AS DATE)) AS latest_edit_date
FROM customer_records
UNION ALL
SELECT 'invoice_records', max(extracted_at), count(*), count(DISTINCT Id), max(CAST(try_strptime(substr(MetaData.LastUpdatedTime, 1, 10), '%Y-%m-%d') AS DATE)) FROM invoice_records
UNION ALL
SELECT 'payment_records', max(extracted_at), count(*), count(DISTINCT Id), max(CAST(try_strptime(substr(MetaData.LastUpdatedTime, 1, 10), '%Y-%m-%d') AS DATE)) FROM payment_records
