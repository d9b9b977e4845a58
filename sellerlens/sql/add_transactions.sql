WITH lr AS (
  SELECT * REPLACE (upper(trim(entry_type)) AS entry_type)
  FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries)
)
SELECT entry_id,
       sha256(seller_id || '|' || entry_type || '|' || strftime(entry_date, '%Y-%m-%d') || '|'
              || CAST(CAST(amount AS DECIMAL(18,2)) AS VARCHAR) || '|' || coalesce(description, '')) AS content_id
FROM lr
