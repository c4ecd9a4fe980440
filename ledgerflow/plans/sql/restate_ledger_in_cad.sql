WITH invoices AS (
    SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month, r.CurrencyRef.value AS currency, i.amount,
           CASE WHEN i.balance > 0 THEN i.balance END AS owed
    FROM stg_invoices i JOIN inv_current r ON r.Id = i.invoice_id
),
rated AS (
    SELECT *,
           CASE currency WHEN 'CAD' THEN 1 WHEN 'USD' THEN (SELECT max_by(usd_cad, indicator_date) FROM macro_monthly WHERE usd_cad IS NOT NULL AND indicator_date <= month) END AS at_invoice,
           CASE currency WHEN 'CAD' THEN 1 WHEN 'USD' THEN (SELECT max_by(usd_cad, indicator_date) FROM macro_monthly WHERE usd_cad IS NOT NULL AND indicator_date <= DATE '2025-06-01') END AS today
    FROM invoices
),
summed AS (
    SELECT month, currency, sum(amount) AS billed, coalesce(sum(owed), 0) AS owed,
           CASE WHEN bool_and(at_invoice IS NOT NULL) THEN sum(round(amount * at_invoice, 2)) END AS billed_cad,
           CASE WHEN bool_and(today IS NOT NULL OR owed IS NULL) THEN coalesce(sum(round(owed * today, 2)), 0) END AS owed_cad,
           CASE WHEN bool_and(at_invoice IS NOT NULL OR owed IS NULL) THEN coalesce(sum(round(owed * at_invoice, 2)), 0) END AS owed_then
    FROM rated GROUP BY month, currency
)
SELECT month, currency, CAST(billed AS DECIMAL(28,2)) AS billed, CAST(owed AS DECIMAL(28,2)) AS owed, CAST(billed_cad AS DECIMAL(28,2)) AS billed_cad,
       CAST(owed_cad AS DECIMAL(28,2)) AS owed_cad, CAST(owed_cad - owed_then AS DECIMAL(28,2)) AS exchange_gain
FROM summed
