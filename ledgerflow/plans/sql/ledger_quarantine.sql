WITH failed AS (
    SELECT 'stg_invoices' AS table_name, invoice_id AS record_id, unnest(list_filter([
        CASE WHEN invoice_date IS NULL THEN 'missing_invoice_date' END,
        CASE WHEN due_raw IS NOT NULL AND due_date IS NULL THEN 'bad_due_date' END,
        CASE WHEN length(invoice_id) > 50 OR length(customer_id) > 50 THEN 'id_too_long' END,
        CASE WHEN amount IS NULL OR (balance_raw IS NOT NULL AND try_cast(balance_raw AS DECIMAL(18,2)) IS NULL) THEN 'amount_overflow' END
    ], lambda r: r IS NOT NULL)) AS reason
    FROM inv_typed
    UNION ALL
    SELECT 'stg_customers', Id, unnest(list_filter([
        CASE WHEN length(Id) > 50 THEN 'id_too_long' END,
        CASE WHEN length(DisplayName) > 200 OR length(PrimaryEmailAddr.Address) > 200
                  OR length(BillAddr.City) > 100 OR length(BillAddr.Country) > 100 THEN 'text_too_long' END,
        CASE WHEN Balance IS NOT NULL AND try_cast(Balance AS DECIMAL(18,2)) IS NULL THEN 'amount_overflow' END
    ], lambda r: r IS NOT NULL))
    FROM cust_current
    UNION ALL
    SELECT 'stg_payments', Id, unnest(list_filter([
        CASE WHEN length(Id) > 50 OR length(CustomerRef.value) > 50 THEN 'id_too_long' END,
        CASE WHEN length(PaymentMethodRef.name) > 50 THEN 'text_too_long' END,
        CASE WHEN try_cast(TotalAmt AS DECIMAL(18,2)) IS NULL THEN 'amount_overflow' END,
        CASE WHEN try_strptime(TxnDate, '%Y-%m-%d') IS NULL THEN 'bad_payment_date' END
    ], lambda r: r IS NOT NULL))
    FROM pay_current
    UNION ALL
    SELECT 'coa_mapping', code, unnest(list_filter([
        CASE WHEN count(*) OVER (PARTITION BY code) > 1 THEN 'duplicate_account' END,
        CASE WHEN incomplete THEN 'missing_value' END
    ], lambda r: r IS NOT NULL))
    FROM (
        SELECT trim(gl_account) AS code,
               coalesce(trim(account_name), '') = '' OR coalesce(trim(fs_line_item), '') = '' OR coalesce(trim(statement), '') = ''
               OR coalesce(trim(section), '') = '' OR try_cast(trim(display_order) AS INTEGER) IS NULL OR coalesce(trim(sign), '') = '' AS incomplete
        FROM account_map
    )
)
SELECT table_name, record_id, reason, count(*) AS rejected_rows FROM failed GROUP BY ALL
