-- Payslip amounts by category per run and known employee.
WITH l AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, liquidac, empleado, concepto, cantidad,
           vunitario, valortotal FROM pay_lines
), x AS (
    SELECT l.empresa, l.liquidac, l.empleado, i.categoria, l.valortotal
    FROM l
    JOIN pay_runs r ON upper(trim(r.empresa)) = l.empresa AND r.codigo = l.liquidac
    JOIN employees e ON upper(trim(e.empresa)) = l.empresa AND e.codigo = l.empleado
    LEFT JOIN pay_items i ON i.codigo = l.concepto
)
SELECT empresa, liquidac AS run_id, empleado AS employee_id,
       CAST(sum(CASE WHEN categoria = 'HABER_REMUN' THEN valortotal ELSE 0 END) AS DECIMAL(18,2)) AS haber_remun,
       CAST(sum(CASE WHEN categoria = 'SAC' THEN valortotal ELSE 0 END) AS DECIMAL(18,2)) AS sac,
       CAST(sum(CASE WHEN categoria = 'NO_REMUN' THEN valortotal ELSE 0 END) AS DECIMAL(18,2)) AS no_remun,
       CAST(sum(CASE WHEN categoria = 'APORTE' THEN valortotal ELSE 0 END) AS DECIMAL(18,2)) AS aporte,
       CAST(sum(CASE WHEN categoria = 'RETENCION' THEN valortotal ELSE 0 END) AS DECIMAL(18,2)) AS retencion,
       CAST(sum(CASE WHEN categoria = 'AJUSTE' THEN valortotal ELSE 0 END) AS DECIMAL(18,2)) AS ajuste,
       CAST(sum(CASE WHEN categoria = 'ANTICIPO' THEN valortotal ELSE 0 END) AS DECIMAL(18,2)) AS anticipo,
       CAST(sum(CASE WHEN categoria = 'LIQUIDACION_FINAL' THEN valortotal ELSE 0 END) AS DECIMAL(18,2)) AS liquidacion_final,
       CAST(sum(CASE WHEN categoria IS NULL OR categoria NOT IN ('HABER_REMUN', 'SAC', 'NO_REMUN', 'APORTE',
                 'RETENCION', 'AJUSTE', 'ANTICIPO', 'LIQUIDACION_FINAL') THEN valortotal ELSE 0 END)
            AS DECIMAL(18,2)) AS uncategorised
FROM x GROUP BY ALL
