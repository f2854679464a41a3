-- Labour cost split equally over each run-employee's month-end centres, one row per centre and
-- non-zero category; shares are integer micro-units rounded half away from zero.
-- uses: labor_cost_detail
WITH runs AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, periodo FROM pay_runs
), hist AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, empleado, ctrocosto, fecha
    FROM center_history WHERE fecha IS NOT NULL
), chosen AS (
    SELECT l.empresa, l.employee_id, l.period, max(h.fecha) AS fecha
    FROM (SELECT DISTINCT empresa, employee_id, period FROM labor_cost_detail) l
    LEFT JOIN hist h
      ON h.empresa = l.empresa AND h.empleado = l.employee_id
     AND h.fecha <= last_day(strptime(l.period || '01', '%Y%m%d')::DATE)
    GROUP BY ALL
), cat AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, codigo, nombre FROM cost_centers
), found AS (
    SELECT c.empresa, c.employee_id, c.period, h.ctrocosto, k.nombre
    FROM chosen c
    JOIN hist h ON h.empresa = c.empresa AND h.empleado = c.employee_id AND h.fecha = c.fecha
    JOIN cat k ON k.empresa = c.empresa AND k.codigo = h.ctrocosto
), cen AS (
    SELECT l.empresa, l.period, l.run_id, l.employee_id, l.gross_rem, l.gross_nonrem,
           l.social_cost + l.union_cost AS contrib, f.ctrocosto, f.nombre,
           count(f.ctrocosto) OVER (PARTITION BY l.empresa, l.run_id, l.employee_id) AS n
    FROM labor_cost_detail l
    LEFT JOIN found f ON f.empresa = l.empresa AND f.employee_id = l.employee_id AND f.period = l.period
), long AS (
    SELECT *, 'BRUTO_REMUNERATIVO' AS category, gross_rem AS v FROM cen
    UNION ALL SELECT *, 'BRUTO_NO_REMUNERATIVO', gross_nonrem FROM cen
    UNION ALL SELECT *, 'CONTRIBUCION_PATRONAL', contrib FROM cen
), q AS (
    SELECT *, CAST(round(v * 100) AS HUGEINT) * 10000 AS num, greatest(n, 1) AS d
    FROM long WHERE v <> 0
)
SELECT empresa, period, run_id, employee_id,
       CASE WHEN n = 0 THEN 'Sin asignar' ELSE CAST(ctrocosto AS VARCHAR) END AS center_code,
       CASE WHEN n = 0 THEN 'Sin asignar' ELSE nombre END AS center_name,
       category,
       CAST(CAST(sign(num) * (abs(num) // d + CASE WHEN 2 * (abs(num) % d) >= d THEN 1 ELSE 0 END)
                 AS DECIMAL(38,6)) * 0.000001 AS DECIMAL(38,6)) AS amount
FROM q
