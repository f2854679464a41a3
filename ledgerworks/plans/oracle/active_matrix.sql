-- Active employees per centre name against the three job types, largest total first.
-- uses: economic_period, infer_terminations, latest_complete_period, job_types, current_active_roster
WITH m AS (
    SELECT CASE WHEN center_name IS NULL OR trim(center_name) = '' THEN 'Sin asignar'
                ELSE center_name END AS label,
           count(*) FILTER (WHERE job_type = 'COCINA') AS cocina,
           count(*) FILTER (WHERE job_type = 'SERVICIO') AS servicio,
           count(*) FILTER (WHERE job_type = 'OTROS') AS otros
    FROM current_active_roster GROUP BY 1
)
SELECT label, cocina, servicio, otros, cocina + servicio + otros AS total,
       CAST(row_number() OVER (ORDER BY cocina + servicio + otros DESC, label ASC) AS INTEGER) AS rank
FROM m
