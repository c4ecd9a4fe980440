SELECT row_number() OVER (ORDER BY overdue_probability DESC, invoice_id) AS priority_rank,
       invoice_id, customer_id, balance, overdue_probability, risk_tier
FROM fact_rows WHERE balance > 0 AND overdue_probability IS NOT NULL
