WITH b AS (
  SELECT DISTINCT asin, try_strptime(report_date, '%m/%d/%Y')::DATE AS date, units_ordered AS units
  FROM business_report_days WHERE asin IN (SELECT asin FROM product_catalog)
),
d AS (SELECT *, max(date) OVER (PARTITION BY asin) AS holdout_end FROM b WHERE date IS NOT NULL),
e AS (SELECT *, max(date) OVER (PARTITION BY asin) AS last_day FROM d WHERE date <= holdout_end - 28),
level AS (SELECT asin, avg(units) AS level, max_by(units, date) AS naive FROM e WHERE date > last_day - 28 GROUP BY ALL),
season AS (SELECT *, dayofweek(date) AS dow FROM e WHERE date > last_day - 56),
overall AS (SELECT asin, avg(units) AS mean FROM season GROUP BY ALL),
factor AS (
  SELECT asin, dow, CASE WHEN any_value(mean) > 0 THEN (count(*) * avg(units) / any_value(mean) + 8) / (count(*) + 8) ELSE 1 END AS factor
  FROM season JOIN overall USING (asin) GROUP BY ALL
),
f AS (
  SELECT d.*, level * coalesce(factor, 1) AS forecast, naive
  FROM d LEFT JOIN level USING (asin) LEFT JOIN factor ON factor.asin = d.asin AND factor.dow = dayofweek(d.date)
  WHERE date > holdout_end - 28
)
SELECT asin, holdout_end, count(*) AS report_days, sum(units)::BIGINT AS actual_units, sum(forecast) AS forecast_units, sum(abs(forecast - units)) AS abs_error,
       sum(abs(forecast - units)) / nullif(sum(units), 0) AS wape, (sum(forecast) - sum(units)) / nullif(sum(units), 0) AS bias,
       sum(abs(naive - units))::DOUBLE AS naive_abs_error
FROM f GROUP BY ALL
