WITH m AS (
    SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS ds, CAST(sum(i.amount) AS DOUBLE) AS y
    FROM stg_invoices i WHERE i.customer_id IN (SELECT customer_id FROM stg_customers)
    GROUP BY 1
)
SELECT m.ds, m.y, CAST(x.bank_rate AS DOUBLE) AS bank_rate, CAST(x.cpi AS DOUBLE) AS cpi,
       CAST(x.sector_index AS DOUBLE) AS sector_index
FROM m LEFT JOIN macro_monthly x ON x.indicator_date = m.ds
