WITH po AS (SELECT DISTINCT ON (order_name, supplier) * FROM purchase_orders),
lines AS (
  SELECT order_name, supplier, u.component AS component, u.number_units AS number_units, u.exw_cost AS exw_cost,
         coalesce(u.stock, 0) AS stock, coalesce(u.previous_order_units, 0) AS previous_order_units,
         coalesce(u.previous_order_exw_cost, 0.0) AS previous_order_exw_cost
  FROM (SELECT order_name, supplier, unnest(units) AS u FROM po)
)
SELECT * FROM lines
