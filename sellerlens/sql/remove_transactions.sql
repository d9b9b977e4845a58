WITH req AS (
  SELECT DISTINCT entry_id FROM ledger_entries
  WHERE upper(trim(entry_type)) NOT IN ('OPERATIONS', 'INVENTORY', 'TAX', 'PROFIT')
  UNION SELECT 'ffffffffffffffff'
),
copies AS (SELECT entry_id, count(*) AS n FROM ledger_entries GROUP BY entry_id)
SELECT entry_id, (n - CASE WHEN entry_id IN (SELECT entry_id FROM req) THEN 1 ELSE 0 END)::BIGINT AS copies
FROM copies
WHERE n - CASE WHEN entry_id IN (SELECT entry_id FROM req) THEN 1 ELSE 0 END > 0
