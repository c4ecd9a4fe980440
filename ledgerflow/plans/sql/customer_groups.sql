WITH RECURSIVE named AS (
    SELECT customer_id, 'name' AS kind, lower(regexp_replace(trim(display_name), ' +', ' ', 'g')) AS text FROM stg_customers
    UNION ALL
    SELECT customer_id, 'email', lower(regexp_replace(trim(email), ' +', ' ', 'g')) FROM stg_customers
),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM named a JOIN named b ON a.kind = b.kind AND a.text = b.text AND a.text <> ''
),
reached AS (
    SELECT customer_id AS a, customer_id AS b FROM stg_customers
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
),
grouped AS (SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a),
balances AS (
    SELECT c.customer_id, coalesce(sum(i.balance) FILTER (i.balance > 0), 0) AS balance
    FROM stg_customers c LEFT JOIN stg_invoices i ON i.customer_id = c.customer_id GROUP BY c.customer_id
)
SELECT g.customer_id, g.group_id, g.group_size, CAST(sum(b.balance) OVER (PARTITION BY g.group_id) AS DECIMAL(28,2)) AS group_balance
FROM grouped g JOIN balances b ON b.customer_id = g.customer_id
