WITH cur AS (
  SELECT * FROM search_term_report
  QUALIFY row_number() OVER (
    PARTITION BY seller_id, report_start, campaign_name, targeting, customer_search_term
    ORDER BY received_at DESC, clicks DESC, spend DESC, sales_7d DESC, impressions DESC,
             orders_7d DESC, units_7d DESC, asin DESC, report_end DESC, match_type DESC, ad_group_name DESC, cpc DESC) = 1
),
words AS (
  SELECT seller_id, unnest(list_distinct(string_split(lower(customer_search_term), ' '))) AS word, clicks, spend, orders_7d, sales_7d FROM cur
)
SELECT seller_id, word, count(*) AS "rows", sum(clicks)::BIGINT AS clicks, sum(spend) AS spend, sum(orders_7d)::BIGINT AS orders, sum(sales_7d) AS sales,
       sum(CASE WHEN sales_7d = 0 THEN spend ELSE 0 END) AS zero_sales_spend, sum(spend) / nullif(sum(sales_7d), 0) AS acos
FROM words WHERE word <> '' GROUP BY seller_id, word
