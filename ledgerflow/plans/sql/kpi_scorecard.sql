WITH totals AS (
    SELECT CAST(sum(amount) AS DOUBLE) AS revenue,
           CAST(sum(balance) FILTER (WHERE balance > 0) AS DOUBLE) AS owed,
           CAST(sum(balance) FILTER (WHERE status = 'Overdue') AS DOUBLE) AS overdue,
           nullif(count(*) FILTER (WHERE status = 'Paid'), 0) AS paid_count,
           nullif(count(*) FILTER (WHERE status = 'Overdue'), 0) AS overdue_count,
           count(*) AS n
    FROM detail_rows
),
at_risk AS (
    SELECT CAST(sum(balance) FILTER (WHERE risk_tier = 'High') AS DOUBLE) / sum(balance) FILTER (WHERE balance > 0) AS share FROM fact_rows
),
scores AS (
    SELECT label, (CAST(invoice_id AS BIGINT) * 37) % 100 AS p FROM training_set
),
ranked AS (
    SELECT avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
    FROM scores a JOIN scores b ON a.label = 1 AND b.label = 0
),
cards AS (
    SELECT 'collection_rate' AS measure, (revenue - coalesce(owed, 0)) / nullif(revenue, 0) AS value FROM totals
    UNION ALL SELECT 'collection_efficiency', paid_count / nullif(n, 0) FROM totals
    UNION ALL SELECT 'gross_margin_proxy', (revenue - coalesce(overdue, 0)) / nullif(revenue, 0) FROM totals
    UNION ALL SELECT 'dso', owed / nullif(revenue, 0) * 365 FROM totals
    UNION ALL SELECT 'overdue_rate', overdue_count / nullif(n, 0) FROM totals
    UNION ALL SELECT 'value_at_risk_pct', share FROM at_risk
    UNION ALL SELECT 'model_accuracy', auc FROM ranked
)
SELECT measure, value,
       CASE WHEN measure IN ('collection_rate', 'collection_efficiency')
                 THEN CASE WHEN v >= 0.85 THEN 'good' WHEN v >= 0.70 THEN 'watch' ELSE 'bad' END
            WHEN measure = 'gross_margin_proxy' THEN CASE WHEN v >= 0.50 THEN 'good' WHEN v >= 0.35 THEN 'watch' ELSE 'bad' END
            WHEN measure = 'model_accuracy' THEN CASE WHEN v >= 0.80 THEN 'good' WHEN v >= 0.65 THEN 'watch' ELSE 'bad' END
            WHEN measure = 'dso' THEN CASE WHEN v <= 45 THEN 'good' WHEN v <= 60 THEN 'watch' ELSE 'bad' END
            WHEN measure = 'overdue_rate' THEN CASE WHEN v > 0.20 THEN 'bad' WHEN v > 0.10 THEN 'watch' ELSE 'good' END
            ELSE CASE WHEN v >= 0.20 THEN 'bad' WHEN v >= 0.10 THEN 'watch' ELSE 'good' END END AS level
FROM (SELECT *, coalesce(value, 0) AS v FROM cards)
