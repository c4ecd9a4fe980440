SELECT 'stg_customers' AS table_name, count(*) AS row_count FROM stg_customers
UNION ALL SELECT 'stg_invoices', count(*) FROM stg_invoices
UNION ALL SELECT 'stg_payments', count(*) FROM stg_payments
UNION ALL SELECT 'coa_mapping', count(*) FROM account_rows
UNION ALL SELECT 'macro_indicators', count(*) FROM macro_monthly
