-- Cost centres in force at each paid month's end, by a MAX over dates instead of intervals.
WITH runs AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, periodo FROM pay_runs
), paid AS (
    SELECT DISTINCT r.empresa, l.empleado, r.periodo,
           last_day(strptime(r.periodo || '01', '%Y%m%d')::DATE) AS month_end
    FROM pay_lines l JOIN runs r ON r.empresa = upper(trim(l.empresa)) AND r.codigo = l.liquidac
), hist AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, empleado, ctrocosto, fecha
    FROM center_history WHERE fecha IS NOT NULL
), chosen AS (
    SELECT p.empresa, p.empleado, p.periodo, max(h.fecha) AS fecha
    FROM paid p LEFT JOIN hist h
      ON h.empresa = p.empresa AND h.empleado = p.empleado AND h.fecha <= p.month_end
    GROUP BY ALL
), cat AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, codigo, nombre FROM cost_centers
), found AS (
    SELECT c.empresa, c.empleado, c.periodo, h.ctrocosto, k.nombre
    FROM chosen c
    JOIN hist h ON h.empresa = c.empresa AND h.empleado = c.empleado AND h.fecha = c.fecha
    JOIN cat k ON k.empresa = c.empresa AND k.codigo = h.ctrocosto
)
SELECT c.empresa, c.empleado AS employee_id, c.periodo AS period,
       coalesce(string_agg(CAST(f.ctrocosto AS VARCHAR), ' / ' ORDER BY f.ctrocosto), 'Sin asignar') AS center_codes,
       CASE WHEN count(f.ctrocosto) = 0 THEN 'Sin asignar'
            ELSE coalesce(string_agg(f.nombre, ' / ' ORDER BY f.ctrocosto), '') END AS center_names,
       CAST(count(f.ctrocosto) AS INTEGER) AS n_centers
FROM chosen c LEFT JOIN found f
  ON f.empresa = c.empresa AND f.empleado = c.empleado AND f.periodo = c.periodo
GROUP BY c.empresa, c.empleado, c.periodo
