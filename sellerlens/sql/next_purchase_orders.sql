WITH lines AS (
  SELECT seller_id, supplier, order_name, ordered_on, unnest(units) AS u
  FROM (SELECT DISTINCT ON (order_name, supplier) * FROM purchase_orders)
),
bought AS (
  SELECT seller_id, u.component AS component, supplier, count(DISTINCT order_name) AS orders, sum(u.number_units)::BIGINT AS units,
         sum(u.number_units * u.exw_cost) AS cost, max(ordered_on) AS last_ordered_on
  FROM lines WHERE u.number_units <> 0 AND u.exw_cost IS NOT NULL GROUP BY ALL
),
cheapest AS (SELECT seller_id, component, min({'unit_cost': cost / units, 'supplier': supplier}) AS best FROM bought GROUP BY ALL),
product AS (SELECT * FROM product_catalog QUALIFY row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC) = 1),
due AS (
  SELECT *, daily_sales * (lead_time_days + 95) - current_stock AS products FROM product
  WHERE daily_sales > 0 AND round_even(current_stock / daily_sales - (lead_time_days + 5), 0) <= 30
),
part AS (
  SELECT seller_id, asin, products, component, sum(quantity)::BIGINT * products AS needed
  FROM (SELECT seller_id, asin, products, unnest(bom, recursive := true) FROM due) WHERE component IS NOT NULL AND quantity IS NOT NULL
  GROUP BY seller_id, asin, products, component
),
latest AS (SELECT asin, max({'day': ordered_on, 'name': order_name}).name AS order_name FROM purchase_orders GROUP BY ALL),
remaining AS (
  SELECT asin, u.component AS component, coalesce(sum(u.stock), 0)::BIGINT AS left_over
  FROM (SELECT asin, unnest(units) AS u FROM purchase_orders JOIN latest USING (asin, order_name)) GROUP BY ALL
)
SELECT seller_id, asin, component, products, needed, coalesce(left_over, 0) AS left_over, greatest(needed - coalesce(left_over, 0), 0) AS units,
       best.supplier AS supplier, best.unit_cost AS unit_cost, greatest(needed - coalesce(left_over, 0), 0) * best.unit_cost AS cost
FROM part LEFT JOIN remaining USING (asin, component) LEFT JOIN cheapest USING (seller_id, component)
