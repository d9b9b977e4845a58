-- Parsed business report, one row per asin and day.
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
