WITH post AS (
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
)
SELECT payout_id, seq::INTEGER AS seq, seller_id, entry_type, entry_date, amount, description, receipts FROM post
