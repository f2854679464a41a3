-- One row per distinct pay line whose run, employee and item all exist, with month-end centres.
-- uses: center_at_month_end
WITH lines AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, liquidac, empleado, concepto, cantidad,
           vunitario, valortotal
    FROM pay_lines
), runs AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, periodo, clase, cierre FROM pay_runs
), emp AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, nombre, cuil FROM employees
)
SELECT l.empresa, r.periodo AS period, l.liquidac AS run_id, r.clase AS run_class,
       r.cierre AS closing_date, l.empleado AS employee_id, e.nombre AS employee_name, e.cuil,
       l.concepto AS item_id, i.nombre AS item_name, i.clase1 AS item_class1,
       i.categoria AS category, l.cantidad AS quantity, l.vunitario AS unit_value,
       l.valortotal AS amount,
       coalesce(c.center_codes, 'Sin asignar') AS center_codes,
       coalesce(c.center_names, 'Sin asignar') AS center_names
FROM lines l
JOIN runs r ON r.empresa = l.empresa AND r.codigo = l.liquidac
JOIN emp e ON e.empresa = l.empresa AND e.codigo = l.empleado
JOIN pay_items i ON i.codigo = l.concepto
LEFT JOIN center_at_month_end c
  ON c.empresa = l.empresa AND c.employee_id = l.empleado AND c.period = r.periodo
