-- Labour cost with the union cost per head, the total rounded once over a common denominator.
-- uses: labor_cost_detail
WITH base AS (
    SELECT upper(trim(l.empresa)) AS empresa, r.periodo AS period, sum(l.valortotal) AS base
    FROM (SELECT DISTINCT upper(trim(empresa)) AS empresa, liquidac, empleado, concepto, cantidad, vunitario, valortotal
          FROM pay_lines) l
    JOIN pay_runs r ON upper(trim(r.empresa)) = l.empresa AND r.codigo = l.liquidac
    JOIN pay_items i ON i.codigo = l.concepto AND i.clase1 IN (1, 2)
    WHERE l.valortotal > 0 GROUP BY ALL
), pool AS (
    SELECT upper(trim(empresa)) AS empresa, periodo AS period,
           sum(coalesce(ss_contrib, 0) + coalesce(os_contrib, 0) + coalesce(renatre_co, 0)
               + coalesce(lrt_apagar, 0) + coalesce(scvo_apag, 0)) AS pool
    FROM declarations GROUP BY ALL
), unions AS (
    SELECT upper(trim(empresa)) AS empresa, periodo AS period, sindicato,
           sum(coalesce(total, 0)) AS total, sum(coalesce(empleados, 0)) AS heads
    FROM union_costs GROUP BY ALL HAVING sum(coalesce(empleados, 0)) > 0
), x AS (
    SELECT d.*, CAST(d.gross_rem * 100 AS HUGEINT) AS gr, CAST((d.gross_rem + d.gross_nonrem) * 100 AS HUGEINT) AS g,
           CAST(coalesce(b.base, 0.01) * 100 AS HUGEINT) AS base,
           CASE WHEN b.base > 0 THEN CAST(coalesce(p.pool, 0) * 100 AS HUGEINT) ELSE 0 END AS pool,
           CAST(coalesce(u.total, 0) * 100 AS HUGEINT) AS owed, CAST(coalesce(u.heads, 1) AS HUGEINT) AS heads
    FROM labor_cost_detail d
    JOIN employees e ON upper(trim(e.empresa)) = d.empresa AND e.codigo = d.employee_id
    LEFT JOIN base b ON b.empresa = d.empresa AND b.period = d.period
    LEFT JOIN pool p ON p.empresa = d.empresa AND p.period = d.period
    LEFT JOIN unions u ON u.empresa = d.empresa AND u.period = d.period AND u.sindicato = e.sindicato
)
SELECT empresa, period, run_id, employee_id, cuil, gross_rem, gross_nonrem, social_cost,
       CAST((2 * owed + heads) // (2 * heads) / 100.0 AS DECIMAL(18,2)) AS union_cost,
       CAST((2 * (g * base * heads + gr * pool * heads + owed * base) + base * heads) // (2 * base * heads)
            / 100.0 AS DECIMAL(18,2)) AS total_cost,
       center_codes, center_names
FROM x
