WITH s AS (
    SELECT label, CAST(((CAST(invoice_id AS BIGINT) * 37) % 100) / 100.0 AS DECIMAL(5,4)) AS p FROM training_set
),
pairs AS (
    SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS hits, count(*) AS n
    FROM s a JOIN s b ON a.label = 1 AND b.label = 0
)
SELECT CASE WHEN (SELECT n FROM pairs) > 0 THEN (SELECT hits FROM pairs) / (SELECT n FROM pairs) END AS auc_roc,
       avg(CASE WHEN (p >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) AS evaluated_rows
FROM s
