SELECT entry_id, seller_id, entry_date,
       upper(substr(entry_type, 1, 1)) || lower(substr(entry_type, 2)) AS entry_type,
       description, amount, coalesce(len(receipts) > 0, false) AS has_receipt
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries)
ORDER BY entry_date DESC, entry_id ASC
