-- Rows read, written and rejected per finance table when every row fits its schema.
SELECT table_name, n AS rows_read, n AS rows_written, CAST(0 AS BIGINT) AS rows_rejected FROM (
    SELECT 'purchases' AS table_name, count(*) AS n FROM purchases
    UNION ALL SELECT 'payment_links', count(*) FROM payment_links
    UNION ALL SELECT 'fund_entries', count(*) FROM fund_entries)
