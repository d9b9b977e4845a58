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
r AS (
  SELECT *, CASE WHEN cpc IS NULL OR cpc = 0 THEN 'hold'
                 WHEN sales_7d = 0 AND clicks > 1.2 * (tgt * (39.99::DOUBLE * (1.0 - 0.05::DOUBLE)) / cpc) - 1 THEN 'zero_sales_cut'
                 WHEN sales_7d = 0 AND clicks < 0.75 * (tgt * (39.99::DOUBLE * (1.0 - 0.05::DOUBLE)) / cpc) - 1 THEN 'zero_sales_raise'
                 WHEN a < tgt THEN 'low_acos_raise'
                 WHEN a > tgt THEN CASE WHEN sales_7d = 0 AND acos IS NULL THEN 'zero_sales_gap' ELSE 'high_acos_cut' END
                 ELSE 'hold' END AS bid_rule
  FROM tt
),
bids AS (
  SELECT *, CASE WHEN bid_rule = 'zero_sales_cut' THEN tgt * (39.99::DOUBLE * (1.0 - 0.05::DOUBLE)) / (clicks + 1)
                 WHEN bid_rule IN ('zero_sales_raise', 'low_acos_raise') THEN cpc * 1.1
                 WHEN bid_rule IN ('high_acos_cut', 'zero_sales_gap') THEN (tgt / a) * cpc END AS new_bid,
            CASE WHEN click_share_pct >= 5 AND bid_rule = 'zero_sales_cut' THEN 'High Traffic Zero Sales'
                 WHEN click_share_pct >= 5 AND bid_rule IN ('high_acos_cut', 'zero_sales_gap') THEN 'High Traffic High ACOS'
                 END AS bid_flag
  FROM r
)
SELECT seller_id, asin, campaign_name, targeting, customer_search_term, cpc, acos, click_share_pct, new_bid, bid_rule, bid_flag FROM bids
