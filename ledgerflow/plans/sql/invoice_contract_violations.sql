SELECT invoice_id, reason FROM (
    SELECT invoice_id, 'missing_invoice_date' AS reason FROM inv_typed WHERE invoice_date IS NULL
    UNION ALL
    SELECT invoice_id, 'bad_due_date' FROM inv_typed WHERE due_raw IS NOT NULL AND due_date IS NULL
    UNION ALL
    SELECT invoice_id, 'id_too_long' FROM inv_typed WHERE length(invoice_id) > 50 OR length(customer_id) > 50
    UNION ALL
    SELECT invoice_id, 'amount_overflow' FROM inv_typed
    WHERE amount IS NULL OR (balance_raw IS NOT NULL AND try_cast(balance_raw AS DECIMAL(18,2)) IS NULL)
) v
