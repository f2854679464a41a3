-- Labour cost per run and employee with integer-cent arithmetic and remainder-based rounding.
-- uses: center_at_month_end
WITH lines AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, liquidac, empleado, concepto, cantidad,
           vunitario, valortotal
    FROM pay_lines
), runs AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, periodo FROM pay_runs
), g AS (
    SELECT l.empresa, r.periodo, l.liquidac, l.empleado,
           coalesce(sum(CASE WHEN i.clase1 IN (1, 2) AND l.valortotal > 0 THEN l.valortotal END), 0) AS gr,
           coalesce(sum(CASE WHEN i.clase1 = 4 AND l.valortotal > 0 THEN l.valortotal END), 0) AS gn
    FROM lines l
    JOIN runs r ON r.empresa = l.empresa AND r.codigo = l.liquidac
    LEFT JOIN pay_items i ON i.codigo = l.concepto
    GROUP BY ALL
), base AS (
    SELECT empresa, periodo, CAST(round(sum(gr) * 100) AS HUGEINT) AS base_c FROM g GROUP BY ALL
), pool AS (
    SELECT upper(trim(empresa)) AS empresa, periodo,
           CAST(round(sum(coalesce(ss_contrib, 0) + coalesce(os_contrib, 0) + coalesce(renatre_co, 0)
                          + coalesce(lrt_apagar, 0) + coalesce(scvo_apag, 0)) * 100) AS HUGEINT) AS pool_c
    FROM declarations GROUP BY ALL
), emp AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, cuil FROM employees
), x AS (
    SELECT g.*, e.cuil, CAST(round(g.gr * 100) AS HUGEINT) AS gr_c, CAST(round(g.gn * 100) AS HUGEINT) AS gn_c,
           coalesce(b.base_c, 0) AS base_c, coalesce(p.pool_c, 0) AS pool_c
    FROM g
    JOIN emp e ON e.empresa = g.empresa AND e.codigo = g.empleado
    LEFT JOIN base b ON b.empresa = g.empresa AND b.periodo = g.periodo
    LEFT JOIN pool p ON p.empresa = g.empresa AND p.periodo = g.periodo
), q AS (
    SELECT x.*, gr_c * pool_c AS soc_n, (gr_c + gn_c) * base_c + gr_c * pool_c AS tot_n FROM x
)
SELECT q.empresa, q.periodo AS period, q.liquidac AS run_id, q.empleado AS employee_id, q.cuil,
       CAST(q.gr AS DECIMAL(18,2)) AS gross_rem, CAST(q.gn AS DECIMAL(18,2)) AS gross_nonrem,
       CAST(CASE WHEN base_c > 0 THEN
            (soc_n // base_c + CASE WHEN 2 * (soc_n % base_c) >= base_c THEN 1 ELSE 0 END) ELSE 0 END
            / 100.0 AS DECIMAL(18,2)) AS social_cost,
       CAST(0 AS DECIMAL(18,2)) AS union_cost,
       CAST(CASE WHEN base_c > 0 THEN
            (tot_n // base_c + CASE WHEN 2 * (tot_n % base_c) >= base_c THEN 1 ELSE 0 END) ELSE gr_c + gn_c END
            / 100.0 AS DECIMAL(18,2)) AS total_cost,
       coalesce(c.center_codes, 'Sin asignar') AS center_codes,
       coalesce(c.center_names, 'Sin asignar') AS center_names
FROM q LEFT JOIN center_at_month_end c
  ON c.empresa = q.empresa AND c.employee_id = q.empleado AND c.period = q.periodo
