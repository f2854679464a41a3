-- Employer contributions split into parts, each share rounded on exact integer-cent fractions.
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
), parts AS (
    SELECT upper(trim(empresa)) AS empresa, periodo,
           CAST(round(sum(coalesce(ss_contrib, 0) + coalesce(os_contrib, 0) + coalesce(renatre_co, 0)) * 100) AS HUGEINT) AS ss_c,
           CAST(round(sum(coalesce(lrt_apagar, 0)) * 100) AS HUGEINT) AS lrt_c,
           CAST(round(sum(coalesce(scvo_apag, 0)) * 100) AS HUGEINT) AS life_c
    FROM declarations GROUP BY ALL
), emp AS (
    SELECT upper(trim(empresa)) AS empresa, codigo FROM employees
), x AS (
    SELECT g.*, CAST(round(g.gr * 100) AS HUGEINT) AS gr_c, coalesce(b.base_c, 0) AS base_c,
           coalesce(p.ss_c, 0) AS ss_c, coalesce(p.lrt_c, 0) AS lrt_c, coalesce(p.life_c, 0) AS life_c
    FROM g
    JOIN emp e ON e.empresa = g.empresa AND e.codigo = g.empleado
    LEFT JOIN base b ON b.empresa = g.empresa AND b.periodo = g.periodo
    LEFT JOIN parts p ON p.empresa = g.empresa AND p.periodo = g.periodo
), n AS (
    -- numerators over base_c; the share itself is gr_c / base_c
    SELECT x.*, gr_c * 100000000 AS pct_n, gr_c * ss_c AS ss_n, gr_c * lrt_c AS lrt_n,
           gr_c * life_c AS life_n, gr_c * (ss_c + lrt_c + life_c) AS tot_n
    FROM x
)
SELECT empresa, periodo AS period, liquidac AS run_id, empleado AS employee_id,
       CAST(gr AS DECIMAL(18,2)) AS gross_rem, CAST(gn AS DECIMAL(18,2)) AS gross_nonrem,
       CAST(CASE WHEN base_c > 0 THEN (pct_n // base_c + CASE WHEN 2 * (pct_n % base_c) >= base_c THEN 1 ELSE 0 END) ELSE 0 END
            / 100000000.0 AS DECIMAL(18,8)) AS pct_share,
       CAST(CASE WHEN base_c > 0 THEN (ss_n // base_c + CASE WHEN 2 * (ss_n % base_c) >= base_c THEN 1 ELSE 0 END) ELSE 0 END
            / 100.0 AS DECIMAL(18,2)) AS contrib_ss,
       CAST(CASE WHEN base_c > 0 THEN (lrt_n // base_c + CASE WHEN 2 * (lrt_n % base_c) >= base_c THEN 1 ELSE 0 END) ELSE 0 END
            / 100.0 AS DECIMAL(18,2)) AS contrib_work_risk,
       CAST(CASE WHEN base_c > 0 THEN (life_n // base_c + CASE WHEN 2 * (life_n % base_c) >= base_c THEN 1 ELSE 0 END) ELSE 0 END
            / 100.0 AS DECIMAL(18,2)) AS contrib_life,
       CAST(0 AS DECIMAL(18,2)) AS contrib_union,
       CAST(CASE WHEN base_c > 0 THEN (tot_n // base_c + CASE WHEN 2 * (tot_n % base_c) >= base_c THEN 1 ELSE 0 END) ELSE 0 END
            / 100.0 AS DECIMAL(18,2)) AS contrib_total
FROM n
