-- Every field is in double quotes; an empty one looks like a doubled quote, so it is marked first.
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
r AS (SELECT file_name, line_number, list_transform(string_split(replace(regexp_replace(regexp_replace(line, '(^|,)""(,|$)', '\1"~"\2', 'g'), '(^|,)""(,|$)', '\1"~"\2', 'g'), '""', chr(1))[2:-2], '","'), lambda x: replace(replace(x, chr(1), '"'), '~', '')) AS f FROM top_search_term_lines WHERE line_number > 1),
t AS (
  SELECT r.file_name, r.line_number, r.f[list_position(h.f, 'Reporting Date')] AS day, r.f[list_position(h.f, 'Search Term')] AS search_term,
         r.f[list_position(h.f, 'Search Frequency Rank')] AS rank, unnest([
         {'position': 1, 'asin': r.f[list_position(h.f, 'Top Clicked Product #1: ASIN')], 'click': r.f[list_position(h.f, 'Top Clicked Product #1: Click Share')], 'conversion': r.f[list_position(h.f, 'Top Clicked Product #1: Conversion Share')]},
         {'position': 2, 'asin': r.f[list_position(h.f, 'Top Clicked Product #2: ASIN')], 'click': r.f[list_position(h.f, 'Top Clicked Product #2: Click Share')], 'conversion': r.f[list_position(h.f, 'Top Clicked Product #2: Conversion Share')]},
         {'position': 3, 'asin': r.f[list_position(h.f, 'Top Clicked Product #3: ASIN')], 'click': r.f[list_position(h.f, 'Top Clicked Product #3: Click Share')], 'conversion': r.f[list_position(h.f, 'Top Clicked Product #3: Conversion Share')]}]) AS p
  FROM r JOIN r h ON h.file_name = r.file_name AND h.line_number = 2 WHERE r.line_number > 2 AND len(r.f) = len(h.f)
),
product AS (SELECT * FROM product_catalog QUALIFY row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC) = 1)
SELECT file_name, line_number, p.position AS position, TRY_CAST(day AS DATE) AS reporting_date, search_term, TRY_CAST(replace(rank, ',', '') AS BIGINT) AS search_frequency_rank,
       seller_id, asin, TRY_CAST(replace(p.click, '%', '') AS DOUBLE) AS click_share_pct, TRY_CAST(replace(p.conversion, '%', '') AS DOUBLE) AS conversion_share_pct,
       EXISTS (SELECT 1 FROM lk WHERE lk.asin = product.asin AND lk.keyword = t.search_term) AS is_tracked,
       EXISTS (SELECT 1 FROM search_term_report s WHERE s.asin = product.asin AND s.targeting = t.search_term) AS is_advertised
FROM t JOIN product ON product.asin = t.p.asin
