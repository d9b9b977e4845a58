WITH lines AS (
  SELECT seller_id, supplier, order_name, ordered_on, unnest(units) AS u
  FROM (SELECT DISTINCT ON (order_name, supplier) * FROM purchase_orders)
),
bought AS (
  SELECT seller_id, u.component AS component, supplier, count(DISTINCT order_name) AS orders, sum(u.number_units)::BIGINT AS units,
         sum(u.number_units * u.exw_cost) AS cost, max(ordered_on) AS last_ordered_on
  FROM lines WHERE u.number_units <> 0 AND u.exw_cost IS NOT NULL GROUP BY ALL
)
SELECT seller_id, component, supplier, orders, units, cost, cost / units AS unit_cost, last_ordered_on, count(*) OVER c AS suppliers, min(cost / units) OVER c AS cheapest_unit_cost, units * min(cost / units) OVER c AS cost_at_cheapest
FROM bought WINDOW c AS (PARTITION BY seller_id, component)
