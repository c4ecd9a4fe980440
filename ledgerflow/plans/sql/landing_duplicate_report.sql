--standalone: repeats, superseded versions and late rows of each landed record set
WITH c AS (SELECT DISTINCT * FROM customer_records),
     i AS (SELECT DISTINCT * FROM invoice_records),
     p AS (SELECT DISTINCT * FROM payment_records)
SELECT 'customer_records' AS table_name,
       (SELECT count(*) FROM customer_records) AS landed_rows,
       (SELECT count(*) FROM customer_records) - (SELECT count(*) FROM c) AS exact_repeats,
       (SELECT count(*) FROM c WHERE coalesce(try_cast(SyncToken AS BIGINT), -1) <
            (SELECT max(coalesce(try_cast(x.SyncToken AS BIGINT), -1)) FROM c x WHERE x.Id = c.Id)) AS superseded_rows,
       (SELECT count(*) FROM customer_records
         WHERE extracted_at > strptime(MetaData.LastUpdatedTime, '%Y-%m-%dT%H:%M:%S%z') + INTERVAL 30 DAY) AS late_rows
UNION ALL
SELECT 'invoice_records',
       (SELECT count(*) FROM invoice_records),
       (SELECT count(*) FROM invoice_records) - (SELECT count(*) FROM i),
       (SELECT count(*) FROM i WHERE coalesce(try_cast(SyncToken AS BIGINT), -1) <
            (SELECT max(coalesce(try_cast(x.SyncToken AS BIGINT), -1)) FROM i x WHERE x.Id = i.Id)),
       (SELECT count(*) FROM invoice_records
         WHERE extracted_at > strptime(MetaData.LastUpdatedTime, '%Y-%m-%dT%H:%M:%S%z') + INTERVAL 30 DAY)
UNION ALL
SELECT 'payment_records',
       (SELECT count(*) FROM payment_records),
       (SELECT count(*) FROM payment_records) - (SELECT count(*) FROM p),
       (SELECT count(*) FROM p WHERE coalesce(try_cast(SyncToken AS BIGINT), -1) <
            (SELECT max(coalesce(try_cast(x.SyncToken AS BIGINT), -1)) FROM p x WHERE x.Id = p.Id)),
       (SELECT count(*) FROM payment_records
         WHERE extracted_at > strptime(MetaData.LastUpdatedTime, '%Y-%m-%dT%H:%M:%S%z') + INTERVAL 30 DAY)
