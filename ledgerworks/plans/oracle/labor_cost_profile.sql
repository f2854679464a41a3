-- Labour cost with the person behind it, by ordered aggregates instead of windows.
-- uses: labor_cost_with_union, infer_terminations, infer_hires, roster
WITH contract AS (
    SELECT upper(trim(empresa)) AS empresa, empleado,
           arg_max(contrato, (coalesce(ingreso, DATE '0001-01-01'), contrato)) AS contract_no
    FROM contracts WHERE egreso IS NULL OR egreso >= DATE '2026-06-15' GROUP BY ALL
), position AS (
    SELECT DISTINCT empresa, employee_id, position_code, position_name FROM roster
), leaver AS (
    SELECT t.empresa, regexp_replace(t.cuil, '[^0-9]', '', 'g') AS person, t.termination_period AS period,
           arg_max((t.reason, r.cierre, t.settlement_total), (t.run_id, t.employee_id)) AS exit
    FROM infer_terminations t
    LEFT JOIN pay_runs r ON upper(trim(r.empresa)) = t.empresa AND r.codigo = t.run_id
    GROUP BY ALL
)
SELECT c.*, e.nombre, CASE e.sexo WHEN 1 THEN 'Masculino' WHEN 2 THEN 'Femenino' ELSE 'No especificado' END,
       e.sindicato, e.fchantig, p.position_code, p.position_name, k.contract_no,
       l.person IS NOT NULL, l.exit[1], l.exit[2], l.exit[3],
       h.cuil IS NOT NULL, h.hire_type, h.gap_months, h.previous_period
FROM labor_cost_with_union c
JOIN employees e ON upper(trim(e.empresa)) = c.empresa AND e.codigo = c.employee_id
LEFT JOIN position p ON p.empresa = c.empresa AND p.employee_id = c.employee_id
LEFT JOIN contract k ON k.empresa = c.empresa AND k.empleado = c.employee_id
LEFT JOIN leaver l ON l.empresa = c.empresa AND l.period = c.period AND l.person <> ''
     AND l.person = regexp_replace(c.cuil, '[^0-9]', '', 'g')
LEFT JOIN infer_hires h ON h.empresa = c.empresa AND h.period = c.period
     AND h.cuil = regexp_replace(c.cuil, '[^0-9]', '', 'g')
