WITH cur AS (
  SELECT * FROM search_term_report
  QUALIFY row_number() OVER (
    PARTITION BY seller_id, report_start, campaign_name, targeting, customer_search_term
    ORDER BY received_at DESC, clicks DESC, spend DESC, sales_7d DESC, impressions DESC,
             orders_7d DESC, units_7d DESC, asin DESC, report_end DESC, match_type DESC, ad_group_name DESC, cpc DESC) = 1
),
ads AS (
  SELECT seller_id, asin, report_start AS week_start, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         sum(units_7d)::BIGINT AS ad_orders, sum(spend) AS ad_spend, sum(sales_7d) AS ad_sales
  FROM cur GROUP BY ALL
),
days AS (
  SELECT DISTINCT seller_id, asin, try_strptime(report_date, '%m/%d/%Y')::DATE AS date,
         TRY_CAST(replace(replace(trim(ordered_product_sales), '$', ''), ',', '') AS DECIMAL(18,2)) AS sales,
         total_order_items, sessions_total
  FROM business_report_days
),
weeks AS (
  SELECT a.*, sum(total_order_items)::BIGINT AS orders, CAST(sum(sales) AS DECIMAL(18,2)) AS sales,
         sum(coalesce(sessions_total, 0))::BIGINT AS sessions
  FROM ads a JOIN days d ON a.seller_id = d.seller_id AND a.asin = d.asin AND d.date BETWEEN week_start AND week_start + 6
  WHERE d.sales IS NOT NULL
  GROUP BY ALL
),
unit AS (
  SELECT *, unit_price - unit_fees - unit_cost AS theoretical_unit_profit
  FROM (
    SELECT asin, current_stock, price_before_discount * (1 - discount) - coalesce(rebate, 0.6) AS unit_price,
           exw_cost AS unit_exw_cost, coalesce(package.cost, 0.0) AS unit_package_cost, shipment_cost AS unit_shipment_cost,
           exw_cost + coalesce(package.cost, 0.0) + shipment_cost AS unit_cost, fees.amazon_fee + fees.fulfillment_fee AS unit_fees
    FROM product_catalog QUALIFY row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC) = 1)
),
w AS (
  SELECT weeks.*, unit.* EXCLUDE (asin),
         row_number() OVER p AS seq, (current_stock - sum(orders) OVER p)::BIGINT AS current_units,
         sales::DOUBLE - orders * unit_fees AS payout, sales::DOUBLE - orders * (unit_fees + unit_cost) AS profit,
         CASE WHEN orders = 0 THEN 0 * ad_spend / nullif(sessions, 0) ELSE ad_spend / nullif(sessions, 0) * sessions / orders END AS cost_of_conversion
  FROM weeks LEFT JOIN unit ON weeks.asin = unit.asin
  WINDOW p AS (PARTITION BY seller_id, weeks.asin ORDER BY week_start)
)
SELECT seller_id, asin, week_start, week_start + 6 AS week_end, seq, impressions, clicks, ad_orders, ad_spend, ad_sales, orders, sales, sessions,
       clicks / nullif(impressions, 0) AS ctr, ad_spend / nullif(clicks, 0) AS cpc, ad_orders / nullif(clicks, 0) AS cr,
       ad_spend / nullif(ad_sales, 0) AS acos, ad_sales / nullif(sales::DOUBLE, 0) AS ad_sales_share, cost_of_conversion,
       ad_spend / nullif(sales::DOUBLE, 0) AS tacos, current_units, unit_price, unit_exw_cost, unit_package_cost, unit_shipment_cost,
       unit_cost, unit_fees, theoretical_unit_profit, theoretical_unit_profit / nullif(unit_price, 0) AS theoretical_margin,
       payout, payout - ad_spend AS payout_after_ads, profit, profit - ad_spend AS profit_after_ads,
       CASE WHEN orders = 0 THEN 0 * unit_cost ELSE profit / orders END AS unit_profit,
       CASE WHEN orders = 0 THEN 0 * unit_cost ELSE profit / orders END - cost_of_conversion AS unit_profit_after_ads,
       CASE WHEN sales = 0 THEN 0 * unit_cost ELSE profit / sales::DOUBLE END AS margin,
       CASE WHEN sales = 0 THEN 0 * unit_cost ELSE (profit - ad_spend) / sales::DOUBLE END AS margin_after_ads
FROM w
