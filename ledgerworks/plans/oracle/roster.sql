-- Roster: one row per distinct contract (or one for an employee without any), with the latest
-- position, site and centre found by ranking each employee's assignments.
WITH emp AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, nombre, cuil FROM employees
), con AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, empleado, contrato, ingreso, egreso,
           causabaja, proporcion, proporcsac
    FROM contracts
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
SELECT e.empresa, e.codigo AS employee_id, e.nombre AS employee_name, e.cuil,
       c.contrato AS contract_no, c.ingreso AS start_date, c.egreso AS end_date,
       c.causabaja AS end_cause, p.puesto AS position_code, p.puestonom AS position_name,
       p.establecim AS site_code, n.ctrocosto AS center_code, n.nombre AS center_name,
       CASE WHEN c.empleado IS NULL THEN 'SinContrato'
            WHEN c.egreso IS NULL OR c.egreso > DATE '2026-06-15' THEN 'Activo'
            ELSE 'Baja' END AS status,
       CAST(date_diff('day', c.ingreso,
                      CASE WHEN c.egreso IS NOT NULL AND c.egreso < DATE '2026-06-15' THEN c.egreso
                           ELSE DATE '2026-06-15' END) AS INTEGER) AS contract_days
FROM emp e
LEFT JOIN con c ON c.empresa = e.empresa AND c.empleado = e.codigo
LEFT JOIN pos p ON p.empresa = e.empresa AND p.empleado = e.codigo
LEFT JOIN cen n ON n.empresa = e.empresa AND n.empleado = e.codigo
