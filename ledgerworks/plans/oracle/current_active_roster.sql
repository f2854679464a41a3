-- The active roster at the latest complete month, with the latest site, position and centre
-- of each employee and the position's job type.
-- uses: economic_period, infer_terminations, latest_complete_period, job_types
WITH runs AS (
    SELECT upper(trim(empresa)) AS empresa, codigo FROM pay_runs
    WHERE clase = 3 AND periodo = (SELECT period FROM latest_complete_period)
), paid AS (
    SELECT DISTINCT r.empresa, l.empleado
    FROM pay_lines l JOIN runs r ON r.empresa = upper(trim(l.empresa)) AND r.codigo = l.liquidac
), emp AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, nombre, cuil FROM employees
), top AS (
    SELECT * FROM (
        SELECT upper(trim(empresa)) AS empresa, empleado, contrato,
               row_number() OVER (PARTITION BY upper(trim(empresa)), empleado
                                  ORDER BY contrato DESC, ingreso DESC, egreso DESC NULLS FIRST) AS rn
        FROM contracts)
    WHERE rn = 1
), pos AS (
    SELECT * FROM (
        SELECT upper(trim(empresa)) AS empresa, empleado, puesto, puestonom, establecim,
               row_number() OVER (PARTITION BY upper(trim(empresa)), empleado
                                  ORDER BY fecha DESC NULLS LAST, puesto DESC,
                                           establecim DESC, puestonom DESC) AS rn
        FROM position_history)
    WHERE rn = 1
), cen AS (
    SELECT c.empresa, c.empleado, c.ctrocosto, k.nombre
    FROM (SELECT upper(trim(empresa)) AS empresa, empleado, ctrocosto,
                 row_number() OVER (PARTITION BY upper(trim(empresa)), empleado
                                    ORDER BY fecha DESC NULLS LAST, ctrocosto DESC) AS rn
          FROM center_history) c
    LEFT JOIN (SELECT DISTINCT upper(trim(empresa)) AS empresa, codigo, nombre FROM cost_centers) k
      ON k.empresa = c.empresa AND k.codigo = c.ctrocosto
    WHERE c.rn = 1
)
SELECT e.empresa, (SELECT period FROM latest_complete_period) AS period, e.codigo AS employee_id,
       e.nombre AS employee_name, e.cuil, t.contrato AS contract_no, o.establecim AS site_code,
       o.puesto AS position_code, o.puestonom AS position_name,
       coalesce(j.job_type, 'OTROS') AS job_type, n.ctrocosto AS center_code, n.nombre AS center_name
FROM paid p
JOIN emp e ON e.empresa = p.empresa AND e.codigo = p.empleado
LEFT JOIN top t ON t.empresa = e.empresa AND t.empleado = e.codigo
LEFT JOIN pos o ON o.empresa = e.empresa AND o.empleado = e.codigo
LEFT JOIN job_types j ON j.position_name = o.puestonom
LEFT JOIN cen n ON n.empresa = e.empresa AND n.empleado = e.codigo
WHERE NOT EXISTS (SELECT 1 FROM infer_terminations x
                  WHERE x.empresa = e.empresa AND x.employee_id = e.codigo
                    AND x.termination_period <= (SELECT period FROM latest_complete_period))
