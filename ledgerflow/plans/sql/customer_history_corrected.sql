WITH inv AS (
    SELECT customer_id, count(*) AS n, sum(balance) AS bal,
           avg(CASE WHEN status = 'Overdue' THEN 1.0 ELSE 0.0 END) AS overdue_rate
    FROM stg_invoices GROUP BY customer_id
)
SELECT h.customer_id, h.avg_days_to_pay, inv.overdue_rate AS historical_overdue_rate,
       inv.n AS invoice_count, CAST(inv.bal AS DECIMAL(28,2)) AS current_balance, h.days_since_last_payment
FROM history_ref h JOIN inv ON inv.customer_id = h.customer_id
