WITH e AS (SELECT DISTINCT ON (entry_id) entry_id, receipts FROM ledger_entries),
req AS (SELECT DISTINCT entry_id FROM ledger_entries UNION SELECT 'ffffffffffffffff')
SELECT req.entry_id, (g.i - 1)::INTEGER AS position, 'found' AS status, e.receipts[g.i] AS receipt
FROM req JOIN e USING (entry_id), generate_series(1, len(e.receipts)) g(i)
WHERE len(e.receipts) > 0
UNION ALL
SELECT req.entry_id, NULL::INTEGER, 'no documents', NULL
FROM req JOIN e USING (entry_id) WHERE e.receipts IS NULL OR len(e.receipts) = 0
UNION ALL
SELECT req.entry_id, NULL::INTEGER, 'not found', NULL
FROM req WHERE req.entry_id NOT IN (SELECT entry_id FROM e)
