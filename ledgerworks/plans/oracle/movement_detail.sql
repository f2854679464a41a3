-- Hire and termination rows from January 2024 on, each joined to the person's centre rows of
-- that month through the CUIL digits of the employee records counted in it.
-- uses: economic_period, infer_hires, infer_terminations, stable_headcount, headcount_by_center
WITH moves AS (
    SELECT 'ALTA' AS kind, empresa, cuil, period, hire_type AS reason, cuil AS person
    FROM infer_hires WHERE period >= '202401'
    UNION ALL
    SELECT 'BAJA', empresa, regexp_replace(cuil, '[^0-9]', '', 'g'), termination_period, reason,
           coalesce(nullif(regexp_replace(cuil, '[^0-9]', '', 'g'), ''), '#' || employee_id)
    FROM infer_terminations WHERE termination_period >= '202401'
), hc AS (
    SELECT DISTINCT h.empresa, coalesce(nullif(regexp_replace(e.cuil, '[^0-9]', '', 'g'), ''), '#' || e.codigo) AS person, h.period, h.center_name, h.job_type
    FROM headcount_by_center h
    JOIN (SELECT upper(trim(empresa)) AS empresa, codigo, cuil FROM employees) e
      ON e.empresa = h.empresa AND e.codigo = h.employee_id
    WHERE h.period >= '202401'
)
SELECT m.kind, m.empresa, m.cuil, m.period, m.reason, hc.center_name, hc.job_type
FROM moves m
LEFT JOIN hc ON hc.empresa = m.empresa AND hc.person = m.person AND hc.period = m.period
