SELECT amazon_order_id, sku, seller_id, asin,
       timezone('UTC', try_strptime(purchase_date, '%Y-%m-%dT%H:%M:%S%z')) AS purchase_ts,
       timezone('UTC', try_strptime(last_updated_date, '%Y-%m-%dT%H:%M:%S%z')) AS last_updated_ts,
       order_status, quantity, item_price, ship_state, ship_country
FROM (SELECT DISTINCT ON (amazon_order_id, sku) * FROM order_report_lines)
