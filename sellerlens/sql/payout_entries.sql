SELECT seller_id, count(*) FILTER (WHERE description = 'Amazon payment')::BIGINT AS payment_entries,
       count(*)::BIGINT AS all_entries
FROM (SELECT DISTINCT ON (entry_id) * FROM ledger_entries) GROUP BY seller_id
