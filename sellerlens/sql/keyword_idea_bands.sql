WITH ideas AS (
  SELECT DISTINCT ON (seller_id, export_date, keyword_phrase) seller_id, asin, export_date, keyword_phrase,
         CASE WHEN regexp_full_match(trim(replace(search_volume, ',', '')), '-?[0-9]+') THEN TRY_CAST(trim(replace(search_volume, ',', '')) AS BIGINT) END AS search_volume,
         CASE WHEN regexp_full_match(trim(replace(replace(competing_products, ',', ''), '>', '')), '-?[0-9]+') THEN TRY_CAST(trim(replace(replace(competing_products, ',', ''), '>', '')) AS BIGINT) END AS competing_products,
         CASE WHEN regexp_full_match(trim(replace(iq_score, ',', '')), '-?[0-9]+') THEN TRY_CAST(trim(replace(iq_score, ',', '')) AS BIGINT) END AS iq_score
  FROM keyword_research_rows WHERE tool = 'magnet'
)
SELECT seller_id, export_date,
       CASE WHEN search_volume <= 250 THEN 'low' WHEN search_volume >= 4000 THEN 'high' ELSE 'middle' END AS band,
       count(*)::BIGINT AS keywords
FROM ideas WHERE search_volume IS NOT NULL GROUP BY ALL
