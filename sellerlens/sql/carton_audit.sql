WITH pr AS (
  SELECT * REPLACE (coalesce(rebate, 0.6) AS rebate) FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC) = 1
),
ca AS (
  SELECT asin,
         CASE WHEN carton IS NOT NULL THEN len(reasons) = 0 END AS carton_ok,
         CASE WHEN carton IS NOT NULL THEN reasons END AS reasons
  FROM (
    SELECT asin, carton,
           list_filter([CASE WHEN greatest(carton.width, carton.length, carton.height) >= 63 THEN 'side' END,
                        CASE WHEN carton.weight >= 22.6 THEN 'weight' END,
                        CASE WHEN carton.number_packages * package.weight >= carton.weight THEN 'packages' END],
                       lambda x: x IS NOT NULL) AS reasons
    FROM pr)
)
SELECT * FROM ca
