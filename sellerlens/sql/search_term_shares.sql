WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY seller_id, report_start, campaign_name, targeting, customer_search_term
      ORDER BY received_at DESC, clicks DESC, spend DESC, sales_7d DESC, impressions DESC,
               orders_7d DESC, units_7d DESC, asin DESC, report_end DESC, match_type DESC, ad_group_name DESC,
               cpc DESC) AS rn
    FROM search_term_report)
  WHERE rn = 1
)
SELECT seller_id, report_start, campaign_name, targeting, customer_search_term,
       clicks * 100.0 / nullif(sum(clicks) OVER w, 0) AS click_share_pct,
       spend * 100.0 / nullif(sum(spend) OVER w, 0) AS spend_share_pct,
       sales_7d * 100.0 / nullif(sum(sales_7d) OVER w, 0) AS sales_share_pct
FROM cur WINDOW w AS (PARTITION BY seller_id, report_start)
