WITH a AS (
    SELECT count(*) FILTER (WHERE risk_tier = 'High') AS n,
           sum(balance) FILTER (WHERE risk_tier = 'High') AS v,
           sum(balance) FILTER (WHERE balance > 0) AS ar
    FROM fact_rows
),
b AS (SELECT n, CAST(round(coalesce(v, 0)) AS BIGINT) AS vr,
             CASE WHEN ar IS NULL OR ar = 0 OR v IS NULL THEN 0 ELSE CAST(v AS DOUBLE) / CAST(ar AS DOUBLE) END AS pct FROM a)
SELECT n || ' invoices at risk — ' || CASE WHEN vr < 0 THEN '-$' ELSE '$' END || format('{:,}', abs(vr)) || ' exposed' AS risk_count_insight,
       n || ' high-risk invoices totalling ' || CASE WHEN vr < 0 THEN '-$' ELSE '$' END || format('{:,}', abs(vr)) || ' — sorted by overdue probability' AS collections_insight,
       CASE WHEN pct >= 0.20 THEN '✗ High exposure — over 20% of AR at risk'
            WHEN pct >= 0.10 THEN '⚠ Moderate exposure — monitor closely'
            ELSE '✓ Low exposure — under 10% of AR at risk' END AS risk_value_insight
FROM b
