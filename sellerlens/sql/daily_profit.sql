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
ads AS (
  SELECT seller_id, date, sum(impressions)::BIGINT AS ad_impressions, sum(clicks)::BIGINT AS ad_clicks,
         CAST(sum(spend) AS DECIMAL(18,2)) AS ad_spend, sum(orders_7d)::BIGINT AS ad_orders,
         CAST(sum(sales_7d) AS DECIMAL(18,2)) AS ad_sales
  FROM c GROUP BY seller_id, date
),
biz AS (
  SELECT seller_id, date, CAST(sum(sales) AS DECIMAL(18,2)) AS sales, sum(units_ordered)::BIGINT AS units,
         sum(total_order_items)::BIGINT AS order_items, sum(sessions)::BIGINT AS sessions
  FROM b GROUP BY seller_id, date
),
perf AS (
  SELECT biz.seller_id, biz.date, sales, units, order_items, sessions, ad_impressions, ad_clicks,
         ad_spend, ad_orders, ad_sales
  FROM biz JOIN ads ON biz.seller_id = ads.seller_id AND biz.date = ads.date
),
m AS (
  SELECT *, sales::DOUBLE * 0.15 + 0.99 + units * 7.33 AS fees,
         sales::DOUBLE * (1 - 0.05) - 0.6 * units AS net
  FROM perf
),
p AS (SELECT *, net - units * 13.62 - fees AS before FROM m)
SELECT seller_id, date, ad_spend, ad_sales, sales, units, order_items, sessions,
       order_items * 100.0 / nullif(sessions, 0) AS conversion_pct,
       fees, net,
       net - fees - ad_spend::DOUBLE AS payout,
       net - fees - ad_spend::DOUBLE * (1 + 0.23) AS payout_taxed,
       before AS profit_before_ads,
       before - ad_spend::DOUBLE AS profit,
       before - ad_spend::DOUBLE * (1 + 0.23) AS profit_taxed,
       before * 100.0 / nullif(net, 0) AS margin_before_ads_pct,
       (before - ad_spend::DOUBLE) * 100.0 / nullif(net, 0) AS margin_pct,
       (before - ad_spend::DOUBLE * (1 + 0.23)) * 100.0 / nullif(net, 0) AS margin_taxed_pct
FROM p
