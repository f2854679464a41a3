-- Payslip totals beside their lines' sums: every key of either table, each side on its own.
WITH l AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, liquidac, empleado, concepto, cantidad, vunitario, valortotal FROM pay_lines
), p AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, liquidac, empleado, periodo, sueldobrto, descuentos, retengcias, sueldoneto, montocontr FROM payslips
), ls AS (
    SELECT l.empresa, liquidac, empleado,
           coalesce(sum(CASE WHEN i.clase1 <> 3 THEN valortotal END), 0) AS g,
           coalesce(sum(CASE WHEN i.clase1 = 3 AND i.nombrenormalizado IS DISTINCT FROM 'Impuesto Ganancias' THEN valortotal END), 0) AS d,
           coalesce(sum(CASE WHEN i.clase1 = 3 AND i.nombrenormalizado = 'Impuesto Ganancias' THEN valortotal END), 0) AS t
    FROM l LEFT JOIN pay_items i ON i.codigo = l.concepto GROUP BY ALL
), ps AS (
    SELECT empresa, liquidac, empleado, sum(sueldobrto) AS g, sum(descuentos) AS d, sum(coalesce(retengcias, 0)) AS t, sum(sueldoneto) AS n FROM p GROUP BY ALL
), k AS (
    SELECT empresa, liquidac, empleado FROM ls UNION SELECT empresa, liquidac, empleado FROM ps
)
SELECT k.empresa, k.liquidac AS run_id, k.empleado AS employee_id,
       CAST(ps.g AS DECIMAL(18,2)), CAST(ps.d AS DECIMAL(18,2)), CAST(ps.t AS DECIMAL(18,2)), CAST(ps.n AS DECIMAL(18,2)),
       CAST(ls.g AS DECIMAL(18,2)), CAST(ls.d AS DECIMAL(18,2)), CAST(ls.t AS DECIMAL(18,2)), CAST(ls.g - ls.d - ls.t AS DECIMAL(18,2)),
       CASE WHEN ps.t IS NULL THEN 'no payslip' WHEN ls.g IS NULL THEN 'no lines'
            WHEN ps.g <> ls.g OR ps.d <> ls.d OR ps.t <> ls.t OR coalesce(ps.n, ls.g - ls.d - ls.t) <> ls.g - ls.d - ls.t THEN 'differs' ELSE 'ok' END
FROM k LEFT JOIN ls ON ls.empresa = k.empresa AND ls.liquidac = k.liquidac AND ls.empleado = k.empleado
LEFT JOIN ps ON ps.empresa = k.empresa AND ps.liquidac = k.liquidac AND ps.empleado = k.empleado
