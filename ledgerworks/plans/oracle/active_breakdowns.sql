-- Active counts by job type (with its share), centre, centre and type, position and type, total.
-- uses: economic_period, infer_terminations, latest_complete_period, job_types, current_active_roster
WITH a AS (
    SELECT coalesce(center_name, 'Sin asignar') AS c, coalesce(position_name, 'Sin asignar') AS p,
           job_type AS j
    FROM current_active_roster
), total AS (SELECT count(*) AS n FROM a)
SELECT 'job_type' AS grouping, NULL AS center_name, NULL AS position_name, j AS job_type,
       count(*) AS employees,
       CAST((count(*) * 100 * 2 + (SELECT n FROM total)) // (2 * (SELECT n FROM total)) AS INTEGER) AS share_pct
FROM a GROUP BY j
UNION ALL
SELECT 'center', c, NULL, NULL, count(*), NULL FROM a GROUP BY c
UNION ALL
SELECT 'center_job', c, NULL, j, count(*), NULL FROM a GROUP BY c, j
UNION ALL
SELECT 'position_job', NULL, p, j, count(*), NULL FROM a GROUP BY p, j
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), NULL FROM a
