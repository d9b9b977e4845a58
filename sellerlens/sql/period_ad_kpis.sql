WITH c AS (
  WITH parsed AS (
    SELECT seller_id, campaign_name,
           try_strptime(report_date, '%b %d, %Y')::DATE AS date,
           try_strptime(campaign_start_date, '%b %d, %Y')::DATE AS start_date,
           try_strptime(campaign_end_date, '%b %d, %Y')::DATE AS end_date,
           portfolio_name, campaign_status, targeting_type,
           TRY_CAST(replace(replace(trim(budget), '$', ''), ',', '') AS DECIMAL(18,2)) AS budget,
           impressions, clicks,
           TRY_CAST(replace(replace(trim(spend), '$', ''), ',', '') AS DECIMAL(18,2)) AS spend,
           TRY_CAST(replace(replace(trim(cpc), '$', ''), ',', '') AS DECIMAL(18,2)) AS cpc,
           orders_7d,
           TRY_CAST(replace(replace(trim(sales_7d), '$', ''), ',', '') AS DECIMAL(18,2)) AS sales_7d,
           TRY_CAST(replace(trim(ctr), '%', '') AS DOUBLE) AS ctr_pct,
           TRY_CAST(replace(trim(acos), '%', '') AS DOUBLE) AS acos_pct,
           gross_impressions, invalid_impressions, gross_clicks, invalid_clicks,
           cpc AS cpc_text
    FROM campaign_report_days
  )
  SELECT DISTINCT seller_id, campaign_name, date, start_date, end_date, portfolio_name, campaign_status,
         targeting_type, budget, impressions, clicks, spend, cpc, orders_7d, sales_7d, ctr_pct, acos_pct,
         gross_impressions, invalid_impressions, gross_clicks, invalid_clicks
  FROM parsed
  WHERE date IS NOT NULL AND budget IS NOT NULL AND spend IS NOT NULL AND sales_7d IS NOT NULL
    AND (cpc_text IS NULL OR cpc IS NOT NULL)
),
b AS (
  SELECT DISTINCT seller_id, asin, date, sales, units_ordered, total_order_items, sessions,
         average_sales_per_order_item, average_selling_price, conversion_pct
  FROM (
    SELECT seller_id, asin,
           try_strptime(report_date, '%m/%d/%Y')::DATE AS date,
           TRY_CAST(replace(replace(trim(ordered_product_sales), '$', ''), ',', '') AS DECIMAL(18,2)) AS sales,
           units_ordered, total_order_items, sessions_total AS sessions,
           TRY_CAST(replace(replace(trim(average_sales_per_order_item), '$', ''), ',', '') AS DECIMAL(18,2)) AS average_sales_per_order_item,
           TRY_CAST(replace(replace(trim(average_selling_price), '$', ''), ',', '') AS DECIMAL(18,2)) AS average_selling_price,
           total_order_items * 100.0 / nullif(sessions_total, 0) AS conversion_pct
    FROM business_report_days
  )
  WHERE date IS NOT NULL AND sales IS NOT NULL AND average_sales_per_order_item IS NOT NULL
    AND average_selling_price IS NOT NULL
),
periods AS (
  SELECT coalesce(a.seller_id, z.seller_id) AS seller_id, coalesce(a.week_start, z.week_start) AS week_start,
         CASE WHEN a.seller_id IS NOT NULL AND z.seller_id IS NOT NULL THEN 'both'
              WHEN a.seller_id IS NOT NULL THEN 'ads_only' ELSE 'business_only' END AS side,
         a.impressions, a.clicks, a.ad_orders, a.ad_spend, a.ad_sales, z.orders, z.sales, z.sessions
  FROM (
    SELECT seller_id, date_trunc('week', date)::DATE AS week_start, sum(impressions)::BIGINT AS impressions,
           sum(clicks)::BIGINT AS clicks, sum(orders_7d)::BIGINT AS ad_orders,
           CAST(sum(spend) AS DECIMAL(18,2)) AS ad_spend, CAST(sum(sales_7d) AS DECIMAL(18,2)) AS ad_sales
    FROM c GROUP BY 1, 2
  ) a FULL JOIN (
    SELECT seller_id, date_trunc('week', date)::DATE AS week_start, sum(total_order_items)::BIGINT AS orders,
           CAST(sum(sales) AS DECIMAL(18,2)) AS sales, sum(sessions)::BIGINT AS sessions
    FROM b GROUP BY 1, 2
  ) z ON a.seller_id = z.seller_id AND a.week_start = z.week_start
)
SELECT seller_id, week_start, clicks::DOUBLE / nullif(impressions, 0) AS ctr,
       ad_orders::DOUBLE / nullif(clicks, 0) AS cr, ad_spend::DOUBLE / nullif(ad_sales::DOUBLE, 0) AS acos
FROM periods WHERE side = 'both'
