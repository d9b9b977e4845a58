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
e AS (
  SELECT seller_id, asin, trim(regexp_replace(lower(customer_search_term), ' +', ' ', 'g')) AS search_term, campaign_name,
         round(sum(spend), 6) AS spend, round(sum(sales_7d), 6) AS sales
  FROM cur WHERE spend > 0 GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY seller_id, asin, search_term
                               ORDER BY sales > 0 DESC, spend / nullif(sales, 0), sales DESC, campaign_name) = 1 AND sales > 0 AS best
  FROM e
)
SELECT seller_id, asin, search_term, count(*) AS campaigns, sum(spend) AS spend, sum(sales) AS sales,
       max(campaign_name) FILTER (best) AS best_campaign, max(spend / nullif(sales, 0)) FILTER (best) AS best_acos,
       sum(spend) FILTER (NOT best) AS other_spend
FROM r GROUP BY ALL HAVING count(*) > 1
