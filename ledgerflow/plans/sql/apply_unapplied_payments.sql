WITH credit AS (
    SELECT p.customer_id, p.payment_id, CAST(r.UnappliedAmt AS DECIMAL(18,2)) AS credit,
           sum(CAST(r.UnappliedAmt AS DECIMAL(18,2))) OVER (PARTITION BY p.customer_id ORDER BY p.payment_date, p.payment_id) AS until
    FROM stg_payments p JOIN pay_current r ON r.Id = p.payment_id
    WHERE CAST(r.UnappliedAmt AS DECIMAL(18,2)) > 0 AND p.customer_id <> ''
),
owed AS (
    SELECT customer_id, invoice_id, balance,
           sum(balance) OVER (PARTITION BY customer_id ORDER BY due_date NULLS LAST, invoice_id) AS until
    FROM stg_invoices WHERE balance > 0 AND customer_id <> ''
)
SELECT c.customer_id, payment_id, invoice_id,
       CAST(least(c.until, o.until) - greatest(c.until - credit, o.until - balance) AS DECIMAL(18,2)) AS applied_amount,
       CAST(o.until - least(c.until, o.until) AS DECIMAL(18,2)) AS open_after
FROM credit c JOIN owed o ON o.customer_id = c.customer_id AND c.until > o.until - balance AND o.until > c.until - credit
