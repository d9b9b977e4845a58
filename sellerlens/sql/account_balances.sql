WITH lr AS (
  SELECT * REPLACE (upper(trim(entry_type)) AS entry_type)
  FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries)
)
SELECT seller_id,
       coalesce(sum(amount) FILTER (WHERE entry_type = 'OPERATIONS'), 0.0) AS operations,
       coalesce(sum(amount) FILTER (WHERE entry_type = 'INVENTORY'), 0.0) AS inventory,
       coalesce(sum(amount) FILTER (WHERE entry_type = 'PROFIT'), 0.0) AS profit
FROM lr GROUP BY seller_id
