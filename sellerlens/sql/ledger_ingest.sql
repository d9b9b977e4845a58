WITH lr AS (
  SELECT * REPLACE (upper(trim(entry_type)) AS entry_type)
  FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries)
),
ing AS (
  SELECT entry_id, seller_id, entry_type, entry_date, amount, description,
         coalesce(len(receipts) > 0, false) AS has_receipt,
         list_filter([CASE WHEN entry_date > DATE '2026-06-30' THEN 'future_date' END,
                      CASE WHEN entry_type NOT IN ('OPERATIONS', 'INVENTORY', 'TAX', 'PROFIT') THEN 'unknown_type' END,
                      CASE WHEN entry_type = 'PROFIT' AND description IS DISTINCT FROM 'Add deserved profit'
                           THEN 'manual_profit' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM lr
)
SELECT * FROM ing
