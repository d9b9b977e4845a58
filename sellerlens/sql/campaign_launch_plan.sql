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
una AS (
  SELECT * FROM lk WHERE NOT EXISTS (
    SELECT 1 FROM search_term_report s WHERE s.asin = lk.asin AND s.targeting = lk.keyword)
),
p AS (
  SELECT *, CASE recommended_structure WHEN '1 KW' THEN 1 WHEN '5 KW' THEN 5 WHEN '10 KW' THEN 10 ELSE 1000000000 END AS size,
         row_number() OVER (PARTITION BY seller_id, asin, recommended_structure, recommended_objective ORDER BY search_volume DESC, keyword) AS place
  FROM una
),
o AS (SELECT seller_id, asin, keyword_phrase, sum(sugg_bid) AS bids, count(sugg_bid) AS offers FROM (SELECT DISTINCT * FROM keyword_research_rows) GROUP BY ALL),
n AS (SELECT seller_id, max(TRY_CAST(nullif(regexp_extract(campaign_name, '^Launch ([0-9]{1,15}) ', 1), '') AS BIGINT)) AS launch FROM search_term_report GROUP BY ALL),
c AS (
  SELECT p.seller_id, p.asin, recommended_structure AS structure, recommended_objective AS objective, (place - 1) // size + 1 AS campaign_number,
         list(keyword ORDER BY place) AS keywords, count(*) AS keyword_count, sum(search_volume)::BIGINT AS search_volume, sum(bids) / nullif(sum(offers), 0) AS bid
  FROM p LEFT JOIN o ON o.seller_id = p.seller_id AND o.asin = p.asin AND o.keyword_phrase = p.keyword GROUP BY ALL
)
SELECT c.seller_id, asin, structure, objective, campaign_number,
       'Launch ' || (coalesce(launch, 0) + 1) || ' ' || asin || '-' || campaign_number || ' ' || structure || ' ' || objective AS campaign_name,
       keywords, keyword_count, search_volume, bid
FROM c LEFT JOIN n ON n.seller_id = c.seller_id
