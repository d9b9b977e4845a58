WITH cc AS (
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
SELECT seller_id, asin, export_date, keyword_phrase, search_volume, position_rank, cpr, volume_class, rank_class,
       recommended_structure,
       CASE WHEN recommended_structure IN ('1 KW', '5 KW') THEN
              CASE WHEN rank_class = 'Premium' THEN 'Stay on Top: Low ACOS'
                   ELSE 'Boost: High ACOS / Maintenance: Low ACOS' END
            ELSE 'Minimize ACOS' END AS recommended_objective
FROM ccl
