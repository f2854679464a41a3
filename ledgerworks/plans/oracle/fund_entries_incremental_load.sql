-- The stream's stored table: each distinct cash-ledger line once, company ids upper-cased.
SELECT DISTINCT * REPLACE (upper(trim(empresa)) AS empresa) FROM fund_entries
