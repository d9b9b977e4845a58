-- Every field is in double quotes; an empty one looks like a doubled quote, so it is marked first.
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
r AS (SELECT seller_id, file_name, line_number, list_transform(string_split(replace(regexp_replace(regexp_replace(line, '(^|,)""(,|$)', '\1"~"\2', 'g'), '(^|,)""(,|$)', '\1"~"\2', 'g'), '""', chr(1))[2:-2], '","'), lambda x: replace(replace(x, chr(1), '"'), '~', '')) AS f FROM competitor_list_lines),
l AS (
  SELECT DISTINCT r.seller_id, r.file_name, upper(trim(r.f[list_position(h.f, 'ASIN')])) AS product_code
  FROM r JOIN r h ON h.seller_id = r.seller_id AND h.file_name = r.file_name AND h.line_number = 1 WHERE r.line_number > 1
),
a AS (
  SELECT seller_id, upper(trim(customer_search_term)) AS product_code, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(spend) AS spend,
         sum(orders_7d)::BIGINT AS orders, sum(sales_7d) AS sales
  FROM cur GROUP BY ALL
)
SELECT seller_id, file_name, product_code, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks, coalesce(spend, 0) AS spend, coalesce(orders, 0) AS orders,
       coalesce(sales, 0) AS sales, spend / nullif(sales, 0) AS acos, clicks IS NOT NULL AS reached
FROM l LEFT JOIN a USING (seller_id, product_code) WHERE product_code <> ''
