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
una AS (
  SELECT * FROM lk WHERE NOT EXISTS (
    SELECT 1 FROM search_term_report s WHERE s.asin = lk.asin AND s.targeting = lk.keyword)
),
adv AS (
  SELECT ts.asin, count(*) AS n, coalesce(sum(lk.search_volume), 0) AS sv
  FROM ts LEFT JOIN lk ON ts.asin = lk.asin AND ts.targeting = lk.keyword GROUP BY ts.asin
),
un AS (SELECT asin, count(*) AS n, coalesce(sum(search_volume), 0) AS sv FROM una GROUP BY asin),
asins AS (SELECT asin FROM adv UNION SELECT asin FROM un)
SELECT asins.asin, 'advertised' AS side, coalesce(adv.n, 0)::BIGINT AS rows, coalesce(adv.sv, 0)::BIGINT AS search_volume
FROM asins LEFT JOIN adv USING (asin)
UNION ALL
SELECT asins.asin, 'unadvertised', coalesce(un.n, 0)::BIGINT, coalesce(un.sv, 0)::BIGINT
FROM asins LEFT JOIN un USING (asin)
