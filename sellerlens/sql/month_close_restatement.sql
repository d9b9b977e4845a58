WITH b AS (SELECT DISTINCT * FROM business_report_days),
c AS (SELECT DISTINCT * FROM campaign_report_days),
r AS (
  SELECT seller_id, try_strptime(report_date, '%m/%d/%Y')::DATE AS date, received_at,
         coalesce(TRY_CAST(replace(replace(trim(ordered_product_sales), '$', ''), ',', '') AS DECIMAL(18,2)), 0) AS sales, 0::DECIMAL(18,2) AS spend FROM b
  UNION ALL
  SELECT seller_id, try_strptime(report_date, '%b %d, %Y')::DATE, received_at,
         0, coalesce(TRY_CAST(replace(replace(trim(spend), '$', ''), ',', '') AS DECIMAL(18,2)), 0) FROM c
),
m AS (SELECT *, date_trunc('month', date)::DATE AS month, received_at >= date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS late FROM r WHERE date IS NOT NULL),
s AS (
  SELECT seller_id, month, coalesce(sum(sales) FILTER (NOT late), 0) AS sales_at_close, sum(sales) AS sales_now,
         coalesce(sum(spend) FILTER (NOT late), 0) AS ad_spend_at_close, sum(spend) AS ad_spend_now, count(*) FILTER (late) AS late_rows, max(received_at) AS last_received_at
  FROM m GROUP BY ALL
)
SELECT seller_id, month, sales_at_close, sales_now, ad_spend_at_close, ad_spend_now, ad_spend_at_close::DOUBLE * 100 / nullif(sales_at_close::DOUBLE, 0) AS tacos_at_close_pct,
       ad_spend_now::DOUBLE * 100 / nullif(sales_now::DOUBLE, 0) AS tacos_now_pct, late_rows, last_received_at
FROM s
