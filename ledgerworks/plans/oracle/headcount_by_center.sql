-- Stable headcount rows repeated once per month-end centre, found by the latest dated
-- assignment at or before the month end and kept only when the catalog knows the code.
-- uses: stable_headcount
WITH hist AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, empleado, ctrocosto, fecha
    FROM center_history WHERE fecha IS NOT NULL
), chosen AS (
    SELECT s.empresa, s.employee_id, s.period, max(h.fecha) AS fecha
    FROM stable_headcount s
    LEFT JOIN hist h
      ON h.empresa = s.empresa AND h.empleado = s.employee_id
     AND h.fecha <= last_day(strptime(s.period || '01', '%Y%m%d')::DATE)
    GROUP BY ALL
), cat AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, codigo, nombre FROM cost_centers
), found AS (
    SELECT c.empresa, c.employee_id, c.period, h.ctrocosto, k.nombre
    FROM chosen c
    JOIN hist h ON h.empresa = c.empresa AND h.empleado = c.employee_id AND h.fecha = c.fecha
    JOIN cat k ON k.empresa = c.empresa AND k.codigo = h.ctrocosto
)
SELECT s.empresa, s.period, s.employee_id,
       coalesce(CAST(f.ctrocosto AS VARCHAR), 'Sin asignar') AS center_code,
       CASE WHEN f.ctrocosto IS NULL THEN 'Sin asignar' ELSE f.nombre END AS center_name,
       s.job_type
FROM stable_headcount s
LEFT JOIN found f ON f.empresa = s.empresa AND f.employee_id = s.employee_id AND f.period = s.period
