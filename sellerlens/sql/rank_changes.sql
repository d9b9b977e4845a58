WITH t AS (
  SELECT DISTINCT ON (asin, snapshot_date, keyword) seller_id, asin, snapshot_date, keyword,
         coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(search_volume), '-?[0-9]+') THEN trim(search_volume) END AS BIGINT), 0) AS volume,
         coalesce(TRY_CAST(CASE WHEN regexp_full_match(trim(organic_rank), '-?[0-9]+') THEN trim(organic_rank) END AS BIGINT), 0) AS rank
  FROM keyword_tracker_rows
),
c AS (
  SELECT *, CASE WHEN rank = 0 THEN 4 WHEN rank <= 19 THEN 1 WHEN rank <= 50 THEN 2 ELSE 3 END AS class,
         dense_rank() OVER (PARTITION BY asin ORDER BY snapshot_date DESC) AS age FROM t
),
d AS (SELECT asin, max(snapshot_date) FILTER (age = 2) AS previous_date, max(snapshot_date) AS snapshot_date FROM c GROUP BY asin HAVING max(age) > 1),
m AS (
  SELECT coalesce(n.seller_id, o.seller_id) AS seller_id, coalesce(n.asin, o.asin) AS asin, coalesce(n.keyword, o.keyword) AS keyword,
         coalesce(n.volume, o.volume) AS search_volume, o.rank AS previous_rank, n.rank AS organic_rank, o.class AS oc, n.class AS nc
  FROM (SELECT * FROM c WHERE age = 1) n FULL JOIN (SELECT * FROM c WHERE age = 2) o ON n.asin = o.asin AND n.keyword = o.keyword
)
SELECT seller_id, m.asin, keyword, previous_date, snapshot_date, search_volume, previous_rank, organic_rank,
       ['Premium', 'Strikezone', 'Low', 'Inexistent'][oc] AS previous_class, ['Premium', 'Strikezone', 'Low', 'Inexistent'][nc] AS rank_class,
       CASE WHEN oc IS NULL THEN 'new' WHEN nc IS NULL THEN 'dropped' WHEN nc < oc THEN 'up' ELSE 'down' END AS change
FROM m JOIN d ON m.asin = d.asin WHERE oc IS DISTINCT FROM nc
