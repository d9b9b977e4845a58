WITH qc AS (
  SELECT DISTINCT ON (asin, reporting_date, search_query) seller_id, asin, reporting_date, search_query,
         search_query_volume, purchases_total,
         purchases_total * 100.0 / nullif(clicks_total, 0) AS market_cvr_pct,
         purchases_asin * 100.0 / nullif(clicks_asin, 0) AS asin_cvr_pct
  FROM query_performance_rows
),
qlatest AS (
  SELECT * FROM qc QUALIFY reporting_date = max(reporting_date) OVER (PARTITION BY asin)
)
SELECT asin, reporting_date, arg_max(market_cvr_pct, search_query) AS market_cvr_pct,
       arg_max(asin_cvr_pct, search_query) AS asin_cvr_pct
FROM qc WHERE lower(search_query) = lower('Magnetic Soap Dispenser')
GROUP BY asin, reporting_date
