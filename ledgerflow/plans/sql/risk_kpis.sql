WITH a AS (
    SELECT nullif(count(*) FILTER (WHERE risk_tier = 'High'), 0) AS high_risk_invoice_count,
           nullif(count(*) FILTER (WHERE risk_tier = 'Medium'), 0) AS medium_risk_invoice_count,
           CAST(sum(balance) FILTER (WHERE risk_tier = 'High') AS DECIMAL(28,2)) AS value_at_risk,
           CAST(sum(implicit_cost_at_current_rate) FILTER (WHERE risk_tier = 'High') AS DECIMAL(20,2)) AS daily_financing_cost,
           sum(balance) FILTER (WHERE balance > 0) AS ar,
           nullif(count(DISTINCT customer_id) FILTER (WHERE risk_tier = 'High'), 0) AS high_risk_customer_count
    FROM fact_rows
)
SELECT high_risk_invoice_count, medium_risk_invoice_count, value_at_risk, daily_financing_cost,
       CASE WHEN ar IS NULL OR ar = 0 OR value_at_risk IS NULL THEN NULL ELSE CAST(value_at_risk AS DOUBLE) / CAST(ar AS DOUBLE) END AS value_at_risk_pct,
       high_risk_customer_count
FROM a
