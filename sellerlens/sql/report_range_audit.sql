SELECT seller_id, min(report_start) AS first_start, max(report_end) AS last_end,
       min(report_start) < DATE '2025-07-01' OR max(report_end) < DATE '2026-06-28' AS rejected
FROM search_term_report GROUP BY seller_id
