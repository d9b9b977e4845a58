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
),
post AS (
  SELECT payout_id, e.seq AS seq, seller_id, e.entry_type AS entry_type, payout_date AS entry_date,
         e.amount AS amount, e.description AS description, e.receipts AS receipts
  FROM (
    SELECT payout_id, seller_id, payout_date, number_units_sold * cost_per_unit AS inv,
           0.03 * (amount - number_units_sold * cost_per_unit) AS p,
           unnest([
             {'seq': 1, 'entry_type': 'OPERATIONS', 'amount': amount, 'description': 'Amazon payment', 'receipts': receipt},
             {'seq': 2, 'entry_type': 'OPERATIONS', 'amount': -(number_units_sold * cost_per_unit), 'description': 'Deduct inventory costs', 'receipts': NULL::VARCHAR[]},
             {'seq': 3, 'entry_type': 'OPERATIONS', 'amount': -(0.03 * (amount - number_units_sold * cost_per_unit)), 'description': 'Deduct deserved profit', 'receipts': NULL::VARCHAR[]},
             {'seq': 4, 'entry_type': 'PROFIT', 'amount': 0.03 * (amount - number_units_sold * cost_per_unit), 'description': 'Add deserved profit', 'receipts': NULL::VARCHAR[]}
           ]) AS e
    FROM payout_requests WHERE cost_per_unit IS NOT NULL
  )
  WHERE e.seq <= 2 OR p > 0
),
combined AS (
  SELECT seller_id, entry_type, amount FROM ing WHERE len(issues) = 0
  UNION ALL SELECT seller_id, entry_type, amount FROM post
)
SELECT seller_id,
       coalesce(sum(amount) FILTER (WHERE entry_type = 'OPERATIONS'), 0.0) AS operations,
       coalesce(sum(amount) FILTER (WHERE entry_type = 'INVENTORY'), 0.0) AS inventory,
       coalesce(sum(amount) FILTER (WHERE entry_type = 'PROFIT'), 0.0) AS profit
FROM combined GROUP BY seller_id
