WITH ct AS (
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
lk AS (SELECT * FROM ct QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY asin)),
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
cc AS (
  SELECT * FROM (
    SELECT DISTINCT ON (seller_id, export_date, keyword_phrase) seller_id, asin, export_date, keyword_phrase,
           coalesce(CASE WHEN regexp_full_match(trim(replace(search_volume, ',', '')), '-?[0-9]+') THEN TRY_CAST(trim(replace(search_volume, ',', '')) AS BIGINT) END, 0) AS search_volume,
           coalesce(CASE WHEN regexp_full_match(trim(position_rank), '-?[0-9]+') THEN TRY_CAST(trim(position_rank) AS BIGINT) END, 0) AS position_rank, cpr, sugg_bid, sugg_min_bid, sugg_max_bid
    FROM keyword_research_rows WHERE tool = 'cerebro')
  WHERE search_volume > 1
),
ccl AS (
  SELECT *,
         CASE WHEN search_volume >= 2000 THEN 'High' WHEN search_volume >= 250 THEN 'Decent' ELSE 'Poor' END AS volume_class,
         CASE WHEN position_rank = 0 THEN 'Inexistent' WHEN position_rank <= 19 THEN 'Premium'
              WHEN position_rank <= 50 THEN 'Strikezone' ELSE 'Low' END AS rank_class,
         CASE WHEN search_volume >= 2000 THEN '1 KW' WHEN search_volume >= 1000 THEN '5 KW'
              WHEN search_volume >= 250 THEN '10 KW' ELSE 'All KW' END AS recommended_structure
  FROM cc
)
SELECT ccl.seller_id, ccl.asin, ccl.export_date, ccl.keyword_phrase, ccl.search_volume, ccl.position_rank,
       ccl.volume_class, ccl.rank_class, ccl.sugg_bid, ccl.sugg_min_bid, ccl.sugg_max_bid,
       q.market_cvr_pct, q.asin_cvr_pct
FROM ccl LEFT JOIN qlatest q ON q.asin = ccl.asin AND q.search_query = ccl.keyword_phrase
WHERE NOT EXISTS (SELECT 1 FROM lk WHERE lk.asin = ccl.asin AND lk.keyword = ccl.keyword_phrase)
