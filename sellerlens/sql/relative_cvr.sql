WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY seller_id, report_start, campaign_name, targeting, customer_search_term
      ORDER BY received_at DESC, clicks DESC, spend DESC, sales_7d DESC, impressions DESC,
               orders_7d DESC, units_7d DESC, asin DESC, report_end DESC, match_type DESC, ad_group_name DESC,
               cpc DESC) AS rn
    FROM search_term_report)
  WHERE rn = 1
),
qc AS (
  SELECT DISTINCT ON (asin, reporting_date, search_query) seller_id, asin, reporting_date, search_query,
         search_query_volume, purchases_total,
         purchases_total * 100.0 / nullif(clicks_total, 0) AS market_cvr_pct,
         purchases_asin * 100.0 / nullif(clicks_asin, 0) AS asin_cvr_pct
  FROM query_performance_rows
),
qlatest AS (
  SELECT * FROM qc QUALIFY reporting_date = max(reporting_date) OVER (PARTITION BY asin)
),
t AS (
  SELECT seller_id, asin, campaign_name, targeting, customer_search_term,
         sum(clicks)::BIGINT AS clicks, sum(spend) AS spend, sum(units_7d)::BIGINT AS units_7d,
         sum(sales_7d) AS sales_7d, sum(orders_7d)::BIGINT AS orders_7d
  FROM cur GROUP BY ALL
),
ts AS (
  SELECT *, spend / nullif(clicks, 0) AS cpc, spend / nullif(sales_7d, 0) AS acos,
         clicks * 100.0 / nullif(sum(clicks) OVER (PARTITION BY seller_id), 0) AS click_share_pct
  FROM t
)
SELECT ts.seller_id, ts.asin, ts.campaign_name, ts.targeting, ts.customer_search_term,
       orders_7d * 100.0 / nullif(clicks::DOUBLE, 0) AS ad_cvr_pct, q.market_cvr_pct,
       CASE WHEN orders_7d * 100.0 / nullif(clicks::DOUBLE, 0) IS NULL OR q.market_cvr_pct IS NULL THEN 'No Data'
            WHEN orders_7d * 100.0 / nullif(clicks::DOUBLE, 0) >= q.market_cvr_pct THEN 'Above Average'
            ELSE 'Below Average' END AS relative_cvr
FROM ts LEFT JOIN qlatest q ON ts.asin = q.asin AND ts.targeting = q.search_query
