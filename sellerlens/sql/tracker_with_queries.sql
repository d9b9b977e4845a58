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
pairs AS (
  SELECT s.asin, s.snapshot_date, max(w.reporting_date) AS reporting_date
  FROM (SELECT DISTINCT asin, snapshot_date FROM ct) s
  JOIN (SELECT DISTINCT asin, reporting_date FROM qc) w
    ON s.asin = w.asin AND w.reporting_date <= s.snapshot_date
  GROUP BY s.asin, s.snapshot_date
),
twq AS (
  SELECT coalesce(t.asin, q.asin) AS asin, coalesce(t.snapshot_date, q.snapshot_date) AS snapshot_date,
         coalesce(t.keyword, q.search_query) AS term, t.keyword IS NOT NULL AS is_tracked,
         q.search_query IS NOT NULL AS has_query, t.search_volume, t.organic_rank, q.market_cvr_pct
  FROM ct t
  FULL JOIN (SELECT qc.*, pairs.snapshot_date FROM qc JOIN pairs
             ON qc.asin = pairs.asin AND qc.reporting_date = pairs.reporting_date) q
    ON t.asin = q.asin AND t.snapshot_date = q.snapshot_date AND t.keyword = q.search_query
)
SELECT * FROM twq
