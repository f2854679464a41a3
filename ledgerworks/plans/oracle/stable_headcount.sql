-- Monthly headcount: known employees paid in a monthly run, less termination months closed
-- and hire months started too close (under 5 days) to the contract start or the month end.
-- uses: economic_period, infer_terminations, center_at_month_end, job_types
WITH runs AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, periodo, clase, cierre FROM pay_runs
), paid AS (
    SELECT DISTINCT r.empresa, l.empleado, r.periodo
    FROM pay_lines l JOIN runs r ON r.empresa = upper(trim(l.empresa)) AND r.codigo = l.liquidac
    WHERE r.clase = 3
), emp AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, cuil FROM employees
), top AS (
    SELECT * FROM (
        SELECT upper(trim(empresa)) AS empresa, empleado, ingreso,
               row_number() OVER (PARTITION BY upper(trim(empresa)), empleado
                                  ORDER BY contrato DESC, ingreso DESC, egreso DESC NULLS FIRST) AS rn
        FROM contracts)
    WHERE rn = 1
), term AS (
    SELECT t.empresa, t.employee_id, t.termination_period, r.cierre
    FROM infer_terminations t LEFT JOIN runs r ON r.empresa = t.empresa AND r.codigo = t.run_id
), pos AS (
    SELECT * FROM (
        SELECT upper(trim(empresa)) AS empresa, empleado, puestonom, establecim,
               row_number() OVER (PARTITION BY upper(trim(empresa)), empleado
                                  ORDER BY fecha DESC NULLS LAST, puesto DESC,
                                           establecim DESC, puestonom DESC) AS rn
        FROM position_history)
    WHERE rn = 1
)
SELECT p.empresa, p.periodo AS period, p.empleado AS employee_id, e.cuil,
       o.establecim AS site_code, o.puestonom AS position_name,
       coalesce(j.job_type, 'OTROS') AS job_type,
       coalesce(c.center_codes, 'Sin asignar') AS center_codes,
       coalesce(c.center_names, 'Sin asignar') AS center_names
FROM paid p
JOIN emp e ON e.empresa = p.empresa AND e.codigo = p.empleado
LEFT JOIN top s ON s.empresa = p.empresa AND s.empleado = p.empleado
LEFT JOIN term t ON t.empresa = p.empresa AND t.employee_id = p.empleado AND t.termination_period = p.periodo
LEFT JOIN pos o ON o.empresa = p.empresa AND o.empleado = p.empleado
LEFT JOIN job_types j ON j.position_name = o.puestonom
LEFT JOIN center_at_month_end c ON c.empresa = p.empresa AND c.employee_id = p.empleado AND c.period = p.periodo
WHERE NOT coalesce(date_diff('day', s.ingreso, t.cierre) < 5, false)
  AND NOT coalesce(strftime(s.ingreso, '%Y%m') = p.periodo
                   AND date_diff('day', s.ingreso, last_day(strptime(p.periodo || '01', '%Y%m%d')::DATE)) < 5, false)
