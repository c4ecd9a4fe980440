WITH settled AS (
    SELECT i.invoice_id, i.customer_id, i.invoice_date, i.due_date, max(p.payment_date) AS settled_date
    FROM stg_invoices i JOIN payment_links p ON p.invoice_id = i.invoice_id
    WHERE i.balance = 0
    GROUP BY ALL
),
prior_invoices AS (
    SELECT i.invoice_id, count(o.invoice_id) AS n, count(s.invoice_id) AS n_settled,
           avg(s.settled_date - s.invoice_date) AS days,
           avg(CASE WHEN s.invoice_id IS NOT NULL THEN CAST(coalesce(s.settled_date > s.due_date, false) AS INT) END) AS late
    FROM stg_invoices i
    LEFT JOIN stg_invoices o ON o.customer_id = i.customer_id AND o.invoice_date < i.invoice_date
    LEFT JOIN settled s ON s.invoice_id = o.invoice_id AND s.settled_date < i.invoice_date
    GROUP BY i.invoice_id
),
prior_payments AS (
    SELECT i.invoice_id, max(p.payment_date) AS last_payment
    FROM stg_invoices i JOIN stg_payments p ON p.customer_id = i.customer_id AND p.payment_date < i.invoice_date
    GROUP BY i.invoice_id
)
SELECT invoice_id, customer_id, invoice_date, n AS prior_invoice_count, n_settled AS prior_settled_count,
       days AS prior_avg_days_to_pay, late AS prior_late_share, CAST(invoice_date - last_payment AS INTEGER) AS days_since_last_payment
FROM stg_invoices JOIN prior_invoices USING (invoice_id) LEFT JOIN prior_payments USING (invoice_id)
