WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY seller_id, report_start, campaign_name, targeting, customer_search_term
      ORDER BY received_at DESC, clicks DESC, spend DESC, sales_7d DESC, impressions DESC,
               orders_7d DESC, units_7d DESC, asin DESC, report_end DESC, match_type DESC, ad_group_name DESC,
               cpc DESC) AS rn
    FROM search_term_report)
  WHERE rn = 1
),
s AS (
  SELECT seller_id, report_start, campaign_name, targeting, customer_search_term, clicks,
         clicks * 100.0 / nullif(sum(clicks) OVER (PARTITION BY seller_id, report_start), 0) AS click_share_pct
  FROM cur
)
SELECT * FROM s WHERE click_share_pct > 5
