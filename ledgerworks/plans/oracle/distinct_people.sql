-- Distinct persons counted directly for every span and choice.
-- uses: headcount_by_center
WITH r AS (
    SELECT h.period, h.empresa, CASE WHEN trim(coalesce(h.center_name, '')) = '' THEN 'Sin asignar' ELSE h.center_name END AS center_name, h.job_type,
           coalesce(nullif(regexp_replace(e.cuil, '[^0-9]', '', 'g'), ''), h.empresa || '#' || h.employee_id) AS person
    FROM headcount_by_center h JOIN employees e ON upper(trim(e.empresa)) = h.empresa AND e.codigo = h.employee_id
), s AS (
    SELECT 'month' AS span_type, period AS span, * FROM r
    UNION ALL SELECT 'quarter', substr(period, 1, 4) || 'Q' || CAST((CAST(substr(period, 5, 2) AS INT) + 2) // 3 AS VARCHAR), * FROM r
    UNION ALL SELECT 'year', substr(period, 1, 4), * FROM r
)
SELECT span_type, span, empresa, center_name, job_type, count(DISTINCT person) AS people
FROM s GROUP BY span_type, span, CUBE (empresa, center_name, job_type)
