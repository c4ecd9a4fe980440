WITH sold AS (
    SELECT CAST(date_trunc('month', d.invoice_date) AS DATE) AS month, d.invoice_id,
           u.line.SalesItemLineDetail AS detail, u.line.Amount AS amount
    FROM detail_rows d JOIN inv_current c ON c.Id = d.invoice_id, unnest(c.Line) AS u(line)
    WHERE u.line.DetailType = 'SalesItemLineDetail'
)
SELECT month, detail.ItemRef.value AS item_id, detail.ItemRef.name AS item_name,
       sum(coalesce(CAST(amount AS DECIMAL(18,2)), 0)) AS revenue,
       sum(coalesce(detail.Qty, 0)) AS quantity,
       count(DISTINCT invoice_id) AS invoice_count
FROM sold
GROUP BY ALL
