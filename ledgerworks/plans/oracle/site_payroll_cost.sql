-- Site costs from one list of single amounts, each with its category.
-- uses: economic_period, infer_terminations
WITH l AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, liquidac, empleado, concepto, cantidad, vunitario, valortotal FROM pay_lines
), p AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, liquidac, empleado, periodo, sueldobrto, descuentos, retengcias, sueldoneto, montocontr FROM payslips
), known AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, codigo FROM employees
), c AS (
    SELECT l.empresa, r.period, l.empleado, i.categoria AS kind, l.valortotal AS amount
    FROM l JOIN economic_period r ON r.empresa = l.empresa AND r.run_id = l.liquidac
    JOIN pay_items i ON i.codigo = l.concepto JOIN known e ON e.empresa = l.empresa AND e.codigo = l.empleado
    LEFT JOIN infer_terminations t ON t.empresa = l.empresa AND t.employee_id = l.empleado
    WHERE i.categoria IN ('HABER_REMUN', 'SAC', 'NO_REMUN')
      AND (coalesce(i.nombrenormalizado, 'Acuerdo No Remunerativo') <> 'Acuerdo No Remunerativo'
           OR t.termination_period IS NULL OR t.termination_period > r.period)
    UNION ALL
    SELECT p.empresa, coalesce(r.economic_period, p.periodo), p.empleado, 'X', p.montocontr
    FROM p LEFT JOIN economic_period r ON r.empresa = p.empresa AND r.run_id = p.liquidac
    WHERE p.montocontr IS NOT NULL AND coalesce(r.run_class, 0) <> 5
), h AS (
    SELECT upper(trim(empresa)) AS empresa, empleado, establecim,
           row_number() OVER (PARTITION BY upper(trim(empresa)), empleado ORDER BY fecha DESC NULLS LAST, puesto DESC, establecim DESC) AS place
    FROM position_history
), g AS (
    SELECT c.empresa, c.period, h.establecim, count(DISTINCT c.empleado) AS people,
           coalesce(sum(CASE WHEN kind = 'HABER_REMUN' THEN amount END), 0) AS a, coalesce(sum(CASE WHEN kind = 'SAC' THEN amount END), 0) AS b,
           coalesce(sum(CASE WHEN kind = 'NO_REMUN' THEN amount END), 0) AS n, coalesce(sum(CASE WHEN kind = 'X' THEN amount END), 0) AS x,
           sum(amount) AS total
    FROM c LEFT JOIN h ON h.empresa = c.empresa AND h.empleado = c.empleado AND h.place = 1 GROUP BY ALL
)
SELECT empresa, period, establecim AS site_code, people, a, b, n, x, total,
       CAST(CAST(sign(total) * ((2 * abs(CAST(total * 100 AS HUGEINT)) + people) // (2 * people)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(18,2)) AS cost_per_person
FROM g
