SELECT invoice_id, status, balance, risk_tier, overdue_probability FROM fact_rows
WHERE invoice_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
  AND status IN ('Open', 'Overdue') AND risk_tier IN ('High', 'Medium')
