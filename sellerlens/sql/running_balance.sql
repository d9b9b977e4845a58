WITH lr AS (
  SELECT * REPLACE (upper(trim(entry_type)) AS entry_type)
  FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries)
)
SELECT seller_id, entry_type, entry_date, day_amount,
       sum(day_amount) OVER (PARTITION BY seller_id, entry_type ORDER BY entry_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM (SELECT seller_id, entry_type, entry_date, sum(amount) AS day_amount FROM lr GROUP BY ALL)
