-- Terminations from final-settlement lines: latest qualifying run per employee by a NOT EXISTS.
-- uses: economic_period
WITH l AS (
    SELECT DISTINCT upper(trim(empresa)) AS empresa, liquidac, empleado, concepto, cantidad,
           vunitario, valortotal FROM pay_lines
), e AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, cuil FROM employees
), x AS (
    SELECT l.empresa, l.liquidac, l.empleado, e.cuil, ep.period, ep.economic_period,
           sum(CASE WHEN i.categoria = 'LIQUIDACION_FINAL' THEN l.valortotal ELSE 0 END) AS settle,
           sum(CASE WHEN i.nombrenormalizado = 'Indemnizacion Art 245 LCT' THEN l.valortotal ELSE 0 END) AS art245,
           sum(CASE WHEN i.nombrenormalizado = 'Indemnizacion Art 247' THEN l.valortotal ELSE 0 END) AS art247,
           sum(CASE WHEN starts_with(i.nombrenormalizado, 'Indemnizacion Art 248') THEN l.valortotal ELSE 0 END) AS art248,
           sum(CASE WHEN i.nombrenormalizado = 'Indemnizacion Sustitutiva Preaviso' THEN l.valortotal ELSE 0 END) AS notice,
           sum(CASE WHEN i.nombrenormalizado = 'Integracion Mes Despido' THEN l.valortotal ELSE 0 END) AS month,
           sum(CASE WHEN i.nombrenormalizado = 'Vacaciones No Gozadas' THEN l.valortotal ELSE 0 END) AS vng,
           sum(CASE WHEN i.nombrenormalizado = 'SAC sobre Vacaciones No Gozadas' THEN l.valortotal ELSE 0 END) AS sac_vng,
           sum(CASE WHEN i.nombrenormalizado = 'Indemnizacion Fallecimiento' THEN l.valortotal ELSE 0 END) AS death
    FROM l
    JOIN economic_period ep ON ep.empresa = l.empresa AND ep.run_id = l.liquidac
    JOIN e ON e.empresa = l.empresa AND e.codigo = l.empleado
    LEFT JOIN pay_items i ON i.codigo = l.concepto
    GROUP BY ALL
    HAVING sum(CASE WHEN i.categoria = 'LIQUIDACION_FINAL' THEN l.valortotal ELSE 0 END) > 0
)
SELECT empresa, empleado AS employee_id, cuil, economic_period AS termination_period,
       period AS admin_period, liquidac AS run_id,
       CASE WHEN death > 0 THEN 'FALLECIMIENTO' WHEN art248 > 0 THEN 'FUERZA_MAYOR'
            WHEN art245 > 0 OR art247 > 0 THEN 'DESPIDO_SIN_CAUSA' ELSE 'RENUNCIA_O_MUTUO' END AS reason,
       CAST(art245 AS DECIMAL(18,2)) AS art245, CAST(art247 AS DECIMAL(18,2)) AS art247,
       CAST(art248 AS DECIMAL(18,2)) AS art248, CAST(notice AS DECIMAL(18,2)) AS notice,
       CAST(month AS DECIMAL(18,2)) AS month, CAST(vng AS DECIMAL(18,2)) AS vng,
       CAST(sac_vng AS DECIMAL(18,2)) AS sac_vng,
       CAST(art245 + art247 + art248 + notice + month AS DECIMAL(18,2)) AS indemnity_total,
       CAST(settle AS DECIMAL(18,2)) AS settlement_total
FROM x a
WHERE NOT EXISTS (
    SELECT 1 FROM x b
    WHERE b.empresa = a.empresa AND b.empleado = a.empleado
      AND (b.economic_period > a.economic_period
           OR (b.economic_period = a.economic_period AND b.liquidac > a.liquidac)))
