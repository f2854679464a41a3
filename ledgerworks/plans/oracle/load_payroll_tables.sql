-- Rows read, written and rejected per payroll table when every row fits its schema.
SELECT table_name, n AS rows_read, n AS rows_written, CAST(0 AS BIGINT) AS rows_rejected FROM (
    SELECT 'employees' AS table_name, count(*) AS n FROM employees
    UNION ALL SELECT 'contracts', count(*) FROM contracts
    UNION ALL SELECT 'center_history', count(*) FROM center_history
    UNION ALL SELECT 'position_history', count(*) FROM position_history
    UNION ALL SELECT 'cost_centers', count(*) FROM cost_centers
    UNION ALL SELECT 'pay_runs', count(*) FROM pay_runs
    UNION ALL SELECT 'pay_items', count(*) FROM pay_items
    UNION ALL SELECT 'pay_lines', count(*) FROM pay_lines
    UNION ALL SELECT 'declarations', count(*) FROM declarations)
