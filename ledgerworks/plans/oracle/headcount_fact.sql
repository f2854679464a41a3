-- Distinct employees per period, company, centre name and job type from January 2024 on.
-- uses: headcount_by_center
SELECT period, empresa, center_name, job_type, count(DISTINCT employee_id) AS employees
FROM headcount_by_center
WHERE period >= '202401'
GROUP BY ALL
