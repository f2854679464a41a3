-- Counts of active staff under every choice of the four dimensions.
-- uses: current_active_roster
SELECT empresa, center, position, job_type, count(*) AS employees
FROM (SELECT empresa, CASE WHEN trim(coalesce(center_name, '')) = '' THEN 'Sin asignar' ELSE center_name END AS center,
             CASE WHEN trim(coalesce(position_name, '')) = '' THEN 'Sin asignar' ELSE position_name END AS position,
             job_type
      FROM current_active_roster)
GROUP BY CUBE (empresa, center, position, job_type)
HAVING count(*) > 0
