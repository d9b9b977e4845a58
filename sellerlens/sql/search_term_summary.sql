WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY seller_id, report_start, campaign_name, targeting, customer_search_term
      ORDER BY received_at DESC, clicks DESC, spend DESC, sales_7d DESC, impressions DESC,
               orders_7d DESC, units_7d DESC, asin DESC, report_end DESC, match_type DESC, ad_group_name DESC,
               cpc DESC) AS rn
    FROM search_term_report)
  WHERE rn = 1
)
SELECT seller_id, report_start, count(*)::BIGINT AS terms, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(spend) AS spend, sum(units_7d)::BIGINT AS orders, sum(sales_7d) AS sales,
       avg(cpc) AS mean_cpc, sum(clicks)::DOUBLE / nullif(sum(impressions), 0) AS ctr,
       sum(units_7d)::DOUBLE / nullif(sum(clicks), 0) AS cr, sum(spend) / nullif(sum(sales_7d), 0) AS acos
FROM cur GROUP BY seller_id, report_start
