SELECT seller_id, campaign_name, targeting,
         CASE WHEN contains(replace(lower(campaign_name), ' ', ''), replace(lower(targeting), ' ', '')) THEN '1 KW'
              WHEN contains(replace(lower(campaign_name), ' ', ''), '5kw') THEN '5 KW'
              WHEN contains(replace(lower(campaign_name), ' ', ''), '10kw') THEN '10 KW' ELSE '-' END AS campaign_structure,
         CASE WHEN contains(replace(lower(campaign_name), ' ', ''), 'stayontop') THEN 'Stay on Top'
              WHEN contains(replace(lower(campaign_name), ' ', ''), 'boost') THEN 'Boost'
              WHEN contains(replace(lower(campaign_name), ' ', ''), 'maintenance') THEN 'Maintenance' ELSE '-' END AS campaign_objective,
         coalesce(TRY_CAST(nullif(regexp_extract(replace(lower(campaign_name), ' ', ''), 'acos([0-9]{0,2})', 1), '') AS INTEGER), 0)
           AS campaign_target_acos
FROM (SELECT DISTINCT seller_id, campaign_name, targeting FROM search_term_report)
