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
ct AS (
  SELECT * FROM (
    SELECT DISTINCT ON (asin, snapshot_date, keyword) seller_id, asin, snapshot_date, keyword,
           coalesce(CASE WHEN regexp_full_match(trim(search_volume), '-?[0-9]+') THEN TRY_CAST(trim(search_volume) AS BIGINT) END, 0) AS search_volume,
           CASE WHEN regexp_full_match(trim(cpr), '-?[0-9]+') THEN TRY_CAST(trim(cpr) AS BIGINT) END AS cpr,
           coalesce(CASE WHEN regexp_full_match(trim(organic_rank), '-?[0-9]+') THEN TRY_CAST(trim(organic_rank) AS BIGINT) END, 0) AS organic_rank,
           coalesce(CASE WHEN regexp_full_match(trim(sponsored_position), '-?[0-9]+') THEN TRY_CAST(trim(sponsored_position) AS BIGINT) END, 0) AS sponsored_position,
           CASE WHEN regexp_full_match(trim(split_part(relative_rank, '/', 1)), '-?[0-9]+') THEN TRY_CAST(trim(split_part(relative_rank, '/', 1)) AS BIGINT) END AS position,
           CASE WHEN regexp_full_match(trim(split_part(ranking_asins, '/', 1)), '-?[0-9]+') THEN TRY_CAST(trim(split_part(ranking_asins, '/', 1)) AS BIGINT) END AS ranking_competitors
    FROM keyword_tracker_rows)
  WHERE search_volume > 1
),
kc AS (
  SELECT *,
         CASE WHEN search_volume >= 2000 THEN 'High' WHEN search_volume >= 250 THEN 'Decent' ELSE 'Poor' END AS volume_class,
         CASE WHEN organic_rank = 0 THEN 'Inexistent' WHEN organic_rank <= 19 THEN 'Premium'
              WHEN organic_rank <= 50 THEN 'Strikezone' ELSE 'Low' END AS rank_class,
         CASE WHEN search_volume >= 2000 THEN '1 KW' WHEN search_volume >= 1000 THEN '5 KW'
              WHEN search_volume >= 250 THEN '10 KW' ELSE 'All KW' END AS recommended_structure,
         CASE WHEN search_volume >= 1000 THEN
                CASE WHEN organic_rank BETWEEN 1 AND 19 THEN 'Stay on Top: Low ACOS'
                     ELSE 'Boost: High ACOS / Maintenance: Low ACOS' END
              ELSE 'Minimize ACOS' END AS recommended_objective,
         CASE WHEN search_volume > 800 AND ranking_competitors >= 4 AND position >= 3 THEN 'Bad' ELSE 'Good' END
           AS relative_rank_class
  FROM ct
),
lk AS (
  SELECT * FROM kc QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY asin)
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
),
rel AS (
  SELECT bids.*, orders_7d * 100.0 / nullif(clicks::DOUBLE, 0) AS ad_cvr_pct, q.market_cvr_pct,
         CASE WHEN orders_7d * 100.0 / nullif(clicks::DOUBLE, 0) IS NULL OR q.market_cvr_pct IS NULL THEN 'No Data'
              WHEN orders_7d * 100.0 / nullif(clicks::DOUBLE, 0) >= q.market_cvr_pct THEN 'Above Average'
              ELSE 'Below Average' END AS relative_cvr
  FROM bids LEFT JOIN qlatest q ON bids.asin = q.asin AND bids.targeting = q.search_query
),
full_rows AS (
  SELECT rel.*, lk.search_volume, lk.organic_rank, lk.rank_class, lk.recommended_objective,
         lk.keyword IS NOT NULL AS is_tracked
  FROM rel LEFT JOIN lk ON rel.asin = lk.asin AND rel.targeting = lk.keyword
)
SELECT seller_id, asin, campaign_name, targeting, customer_search_term, clicks, spend, units_7d, sales_7d, cpc, acos, click_share_pct, campaign_structure,
       campaign_objective, campaign_target_acos, rank_class, relative_cvr,
       CASE WHEN campaign_objective = 'Stay on Top' THEN 'stay_on_top' WHEN campaign_objective = 'Boost' THEN 'boost'
            ELSE 'other' END AS segment,
       new_bid, bid_rule, bid_flag
FROM full_rows
