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
latest AS (SELECT seller_id, max(date) AS latest_date FROM c GROUP BY seller_id),
enabled AS (
  SELECT c.seller_id, c.campaign_name, latest.latest_date
  FROM c JOIN latest ON c.seller_id = latest.seller_id AND c.date = latest.latest_date
  WHERE c.campaign_status = 'ENABLED'
)
SELECT seller_id, campaign_name, latest_date,
       (count(*) OVER (PARTITION BY seller_id))::BIGINT AS enabled_count
FROM enabled
