-- Company tables with no row of a company that uses that part of the system.
WITH payroll_co AS (SELECT DISTINCT upper(trim(empresa)) AS empresa FROM pay_runs),
finance_co AS (
    SELECT upper(trim(empresa)) AS empresa FROM purchases
    UNION SELECT upper(trim(empresa)) FROM fund_entries
), present AS (
    SELECT DISTINCT 'employees' AS t, upper(trim(empresa)) AS empresa FROM employees
    UNION SELECT DISTINCT 'contracts', upper(trim(empresa)) FROM contracts
    UNION SELECT DISTINCT 'center_history', upper(trim(empresa)) FROM center_history
    UNION SELECT DISTINCT 'position_history', upper(trim(empresa)) FROM position_history
    UNION SELECT DISTINCT 'cost_centers', upper(trim(empresa)) FROM cost_centers
    UNION SELECT DISTINCT 'pay_runs', upper(trim(empresa)) FROM pay_runs
    UNION SELECT DISTINCT 'pay_lines', upper(trim(empresa)) FROM pay_lines
    UNION SELECT DISTINCT 'declarations', upper(trim(empresa)) FROM declarations
    UNION SELECT DISTINCT 'purchases', upper(trim(empresa)) FROM purchases
    UNION SELECT DISTINCT 'payment_links', upper(trim(empresa)) FROM payment_links
    UNION SELECT DISTINCT 'fund_entries', upper(trim(empresa)) FROM fund_entries
), expected AS (
    SELECT t.t, c.empresa FROM payroll_co c
    CROSS JOIN (VALUES ('employees'), ('contracts'), ('center_history'), ('position_history'),
                       ('cost_centers'), ('pay_runs'), ('pay_lines'), ('declarations')) t(t)
    UNION ALL
    SELECT t.t, c.empresa FROM finance_co c
    CROSS JOIN (VALUES ('purchases'), ('payment_links'), ('fund_entries')) t(t)
)
SELECT e.t AS table_name, e.empresa, '(sin carga)' AS last_load
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.t = e.t AND p.empresa = e.empresa)
