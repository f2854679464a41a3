-- Employees active in May 2026: paid in that month's monthly run, existing, and with no
-- inferred termination at or before it; their contract is the highest-numbered one.
-- uses: economic_period, infer_terminations
WITH paid AS (
    SELECT DISTINCT r.empresa, l.empleado
    FROM pay_lines l
    JOIN (SELECT upper(trim(empresa)) AS empresa, codigo FROM pay_runs
          WHERE clase = 3 AND periodo = '202605') r
      ON r.empresa = upper(trim(l.empresa)) AND r.codigo = l.liquidac
), emp AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, nombre, cuil FROM employees
), top AS (
    SELECT * FROM (
        SELECT upper(trim(empresa)) AS empresa, empleado, contrato, ingreso, egreso,
               row_number() OVER (PARTITION BY upper(trim(empresa)), empleado
                                  ORDER BY contrato DESC, ingreso DESC, egreso DESC NULLS FIRST) AS rn
        FROM contracts)
    WHERE rn = 1
)
SELECT e.empresa, '202605' AS period, e.codigo AS employee_id, e.nombre AS employee_name, e.cuil,
       t.contrato AS contract_no, t.ingreso AS start_date, t.egreso AS end_date
FROM paid p
JOIN emp e ON e.empresa = p.empresa AND e.codigo = p.empleado
LEFT JOIN top t ON t.empresa = e.empresa AND t.empleado = e.codigo
WHERE NOT EXISTS (SELECT 1 FROM infer_terminations x
                  WHERE x.empresa = e.empresa AND x.employee_id = e.codigo
                    AND x.termination_period <= '202605')
