SELECT c.customer_id,
       CAST(coalesce((SELECT sum(i.balance) FROM stg_invoices i
                      WHERE i.customer_id = c.customer_id AND i.balance > 0), 0) AS DECIMAL(28,2)) AS balance
FROM stg_customers c
