WITH q AS (SELECT DISTINCT * FROM query_performance_rows),
s AS (
  SELECT seller_id, asin, search_query, sum(impressions_asin)::BIGINT AS impressions, sum(clicks_asin)::BIGINT AS clicks,
         sum(cart_adds_asin)::BIGINT AS cart_adds, sum(purchases_asin)::BIGINT AS purchases,
         sum(impressions_total) AS mi, sum(clicks_total) AS mc, sum(cart_adds_total) AS ma, sum(purchases_total) AS mp
  FROM q GROUP BY ALL
),
i AS (
  SELECT *, clicks / nullif(impressions, 0) / nullif(mc / nullif(mi, 0), 0) AS click_index,
         cart_adds / nullif(clicks, 0) / nullif(ma / nullif(mc, 0), 0) AS cart_index,
         purchases / nullif(cart_adds, 0) / nullif(mp / nullif(ma, 0), 0) AS purchase_index
  FROM s
),
l AS (SELECT *, least(coalesce(click_index, 9), coalesce(cart_index, 9), coalesce(purchase_index, 9)) AS low FROM i)
SELECT seller_id, asin, search_query, impressions, clicks, cart_adds, purchases, click_index, cart_index, purchase_index,
       CASE WHEN low >= 1 THEN NULL WHEN click_index = low THEN 'click' WHEN cart_index = low THEN 'cart' ELSE 'purchase' END AS weakest_step
FROM l
