--standalone: latest valid fetch per month upserted into the macro table
WITH obs AS (
    SELECT fetch_id, fetched_at,
           CAST(date_trunc('month', CAST(timezone('UTC', fetched_at) AS DATE)) AS DATE) AS indicator_date,
           try_cast(try_cast(json_extract_string(
               CASE WHEN json_valid(body) THEN body END, '$.observations[-1].' || series || '.v') AS DECIMAL(12,6)) / 100 AS DECIMAL(5,4)) AS bank_rate
    FROM rate_payloads
),
src AS (
    SELECT indicator_date, bank_rate FROM obs WHERE bank_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY indicator_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT coalesce(t.indicator_date, s.indicator_date) AS indicator_date,
       coalesce(s.bank_rate, t.bank_rate) AS bank_rate, t.cpi, t.gdp_growth, t.usd_cad, t.sector_index, t.consumer_confidence
FROM macro_monthly t FULL OUTER JOIN src s ON s.indicator_date = t.indicator_date
