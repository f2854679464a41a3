-- Filter values: monthly-run periods from January 2024, named centres and companies seen in
-- the centre headcount or the active roster.
-- uses: economic_period, infer_terminations, stable_headcount, headcount_by_center, latest_complete_period, job_types, current_active_roster, center_at_month_end
WITH seen AS (
    SELECT empresa, center_name FROM headcount_by_center WHERE period >= '202401'
    UNION ALL
    SELECT empresa, center_name FROM current_active_roster
)
SELECT DISTINCT 'period' AS kind, periodo AS value FROM pay_runs WHERE clase = 3 AND periodo >= '202401'
UNION
SELECT DISTINCT 'center', center_name FROM seen
WHERE center_name IS NOT NULL AND center_name <> 'Sin asignar'
UNION
SELECT DISTINCT 'company', empresa FROM seen
