WITH ideas AS (
  SELECT DISTINCT ON (seller_id, export_date, keyword_phrase) seller_id, asin, export_date, keyword_phrase,
         CASE WHEN regexp_full_match(trim(replace(search_volume, ',', '')), '-?[0-9]+') THEN TRY_CAST(trim(replace(search_volume, ',', '')) AS BIGINT) END AS search_volume,
         CASE WHEN regexp_full_match(trim(replace(replace(competing_products, ',', ''), '>', '')), '-?[0-9]+') THEN TRY_CAST(trim(replace(replace(competing_products, ',', ''), '>', '')) AS BIGINT) END AS competing_products,
         CASE WHEN regexp_full_match(trim(replace(iq_score, ',', '')), '-?[0-9]+') THEN TRY_CAST(trim(replace(iq_score, ',', '')) AS BIGINT) END AS iq_score
  FROM keyword_research_rows WHERE tool = 'magnet'
)
SELECT * FROM (
  SELECT seller_id, export_date,
         row_number() OVER (PARTITION BY seller_id, export_date
                            ORDER BY competing_products ASC NULLS LAST, iq_score DESC NULLS LAST,
                                     keyword_phrase ASC NULLS LAST)::INTEGER AS rank,
         keyword_phrase, competing_products, iq_score
  FROM ideas)
WHERE rank <= 5
