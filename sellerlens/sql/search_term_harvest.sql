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
),
lab AS (SELECT *, CASE WHEN contains(replace(lower(campaign_name), ' ', ''), replace(lower(targeting), ' ', '')) THEN '1 KW'
              WHEN contains(replace(lower(campaign_name), ' ', ''), '5kw') THEN '5 KW'
              WHEN contains(replace(lower(campaign_name), ' ', ''), '10kw') THEN '10 KW' ELSE '-' END AS campaign_structure,
         CASE WHEN contains(replace(lower(campaign_name), ' ', ''), 'stayontop') THEN 'Stay on Top'
              WHEN contains(replace(lower(campaign_name), ' ', ''), 'boost') THEN 'Boost'
              WHEN contains(replace(lower(campaign_name), ' ', ''), 'maintenance') THEN 'Maintenance' ELSE '-' END AS campaign_objective,
         coalesce(TRY_CAST(nullif(regexp_extract(replace(lower(campaign_name), ' ', ''), 'acos([0-9]{0,2})', 1), '') AS INTEGER), 0)
           AS campaign_target_acos FROM ts),
tt AS (
  SELECT *, CASE WHEN campaign_target_acos = 0 THEN 0.3::DOUBLE ELSE campaign_target_acos / 100.0 END AS tgt,
         coalesce(acos, 400.0) AS a
  FROM lab
),
h AS (
  SELECT *, CASE WHEN sales_7d = 0 THEN CASE WHEN clicks > 1.2 * (tgt * (39.99::DOUBLE * (1.0 - 0.05::DOUBLE)) / cpc) - 1 THEN 'Negate' END
                 WHEN acos > tgt AND click_share_pct > 5 THEN 'Upscale (High Traffic High ACOS)'
                 WHEN acos > tgt THEN 'Upscale and Negate'
                 WHEN acos < tgt THEN 'Upscale' END AS action
  FROM tt WHERE cpc > 0 AND (campaign_name ILIKE '%broad%' OR campaign_name ILIKE '%phrase%')
)
SELECT seller_id, asin, campaign_name, targeting, customer_search_term, clicks, spend, sales_7d, action,
       CASE WHEN action = 'Upscale' THEN 1.1 * cpc WHEN action <> 'Negate' THEN tgt / acos * cpc END AS new_bid,
       EXISTS (SELECT 1 FROM cur c WHERE c.seller_id = h.seller_id AND c.asin = h.asin AND c.match_type = 'EXACT'
               AND lower(trim(c.targeting)) = lower(trim(h.customer_search_term))) AS already_exact
FROM h WHERE action IS NOT NULL
