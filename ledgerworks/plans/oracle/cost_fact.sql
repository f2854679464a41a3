-- Cost by centre from January 2024 on, with the job type of the latest position, summed in
-- micro-units and rounded to cents half away from zero.
-- uses: cost_by_center, job_types
WITH pos AS (
    SELECT * FROM (
        SELECT upper(trim(empresa)) AS empresa, empleado, puestonom,
               row_number() OVER (PARTITION BY upper(trim(empresa)), empleado
                                  ORDER BY fecha DESC NULLS LAST, puesto DESC,
                                           establecim DESC, puestonom DESC) AS rn
        FROM position_history)
    WHERE rn = 1
), s AS (
    SELECT c.period, c.empresa, c.center_name, coalesce(j.job_type, 'OTROS') AS job_type,
           c.category, sum(CAST(c.amount * 1000000 AS HUGEINT)) AS units
    FROM cost_by_center c
    LEFT JOIN pos p ON p.empresa = c.empresa AND p.empleado = c.employee_id
    LEFT JOIN job_types j ON j.position_name = p.puestonom
    WHERE c.period >= '202401'
    GROUP BY ALL
)
SELECT period, empresa, center_name, job_type, category,
       CAST(CAST(sign(units) * (abs(units) // 10000 + CASE WHEN 2 * (abs(units) % 10000) >= 10000 THEN 1 ELSE 0 END)
                 AS DECIMAL(38,2)) * 0.01 AS DECIMAL(18,2)) AS amount
FROM s
