-- Hires and rehires per person from paid periods, with a self-join for the previous period.
WITH emp AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, regexp_replace(cuil, '[^0-9]', '', 'g') AS cuil
    FROM employees WHERE cuil IS NOT NULL AND regexp_replace(cuil, '[^0-9]', '', 'g') <> ''
), paid AS (
    SELECT DISTINCT e.empresa, e.cuil, r.periodo
    FROM pay_lines l
    JOIN pay_runs r ON upper(trim(r.empresa)) = upper(trim(l.empresa)) AND r.codigo = l.liquidac
    JOIN emp e ON e.empresa = upper(trim(l.empresa)) AND e.codigo = l.empleado
), prev AS (
    SELECT a.empresa, a.cuil, a.periodo, max(b.periodo) AS previous_period
    FROM paid a LEFT JOIN paid b ON b.empresa = a.empresa AND b.cuil = a.cuil AND b.periodo < a.periodo
    GROUP BY ALL
), g AS (
    SELECT *, (CAST(left(periodo, 4) AS INTEGER) * 12 + CAST(right(periodo, 2) AS INTEGER))
            - (CAST(left(previous_period, 4) AS INTEGER) * 12 + CAST(right(previous_period, 2) AS INTEGER)) - 1 AS gap
    FROM prev
)
SELECT empresa, cuil, periodo AS period,
       CASE WHEN previous_period IS NULL THEN 'ALTA_NUEVA' ELSE 'REINGRESO' END AS hire_type,
       CAST(coalesce(gap, 0) AS INTEGER) AS gap_months, previous_period
FROM g WHERE previous_period IS NULL OR gap >= 1
