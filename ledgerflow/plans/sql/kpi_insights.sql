WITH k AS (
    SELECT CASE WHEN total_revenue IS NULL OR total_revenue = 0 THEN NULL
                ELSE CAST(coalesce(total_revenue, 0) - coalesce(outstanding_ar, 0) AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS cr,
           CAST(overdue_n AS DOUBLE) / n AS orate,
           CASE WHEN total_revenue = 0 THEN NULL ELSE CAST(outstanding_ar AS DOUBLE) / CAST(total_revenue AS DOUBLE) * 365 END AS dso,
           CASE WHEN total_revenue IS NULL OR total_revenue = 0 THEN NULL
                ELSE CAST(coalesce(total_revenue, 0) - coalesce(overdue_amount, 0) AS DOUBLE) / CAST(total_revenue AS DOUBLE) END AS gm,
           CAST(paid_n AS DOUBLE) / n AS eff
    FROM (
        SELECT sum(amount) AS total_revenue, sum(balance) FILTER (WHERE balance > 0) AS outstanding_ar,
               sum(balance) FILTER (WHERE status = 'Overdue') AS overdue_amount,
               nullif(count(*) FILTER (WHERE status = 'Overdue'), 0) AS overdue_n,
               nullif(count(*) FILTER (WHERE status = 'Paid'), 0) AS paid_n, nullif(count(*), 0) AS n
        FROM detail_rows
    ) a
)
SELECT CASE WHEN coalesce(cr, 0) >= 0.85 THEN '✓ Healthy — above 85% benchmark'
            WHEN coalesce(cr, 0) >= 0.70 THEN '⚠ Watch — below 85% benchmark'
            ELSE '✗ Critical — below 70%, immediate action needed' END AS collection_rate_insight,
       CASE WHEN coalesce(orate, 0) > 0.20 THEN '✗ ' || CAST(round(coalesce(orate, 0) * 100) AS BIGINT) || '% overdue — above 20% threshold'
            WHEN coalesce(orate, 0) > 0.10 THEN '⚠ ' || CAST(round(coalesce(orate, 0) * 100) AS BIGINT) || '% overdue — monitor'
            ELSE '✓ ' || CAST(round(coalesce(orate, 0) * 100) AS BIGINT) || '% overdue — portfolio healthy' END AS portfolio_health_insight,
       CASE WHEN coalesce(gm, 0) >= 0.50 THEN '✓ Strong — above 50% benchmark for professional services'
            WHEN coalesce(gm, 0) >= 0.35 THEN '⚠ Acceptable — above 35% minimum benchmark'
            ELSE '✗ Below benchmark — review cost structure' END AS gross_margin_insight,
       CASE WHEN coalesce(dso, 0) <= 45 THEN '✓ Healthy — under 45-day benchmark'
            WHEN coalesce(dso, 0) <= 60 THEN '⚠ Slow — above 45-day benchmark'
            ELSE '✗ Critical — over 60 days, cash flow at risk' END AS dso_insight,
       CASE WHEN coalesce(eff, 0) >= 0.85 THEN '✓ Strong collections process'
            WHEN coalesce(eff, 0) >= 0.70 THEN '⚠ Room to improve — target 85%'
            ELSE '✗ Collections process needs attention' END AS collection_efficiency_insight
FROM k
