-- Active employees with their labour cost in the evaluated month, rounded to whole units.
-- uses: economic_period, infer_terminations, latest_complete_period, job_types, current_active_roster, center_at_month_end, labor_cost_detail
WITH c AS (
    SELECT empresa, employee_id, period, sum(CAST(round(total_cost * 100) AS HUGEINT)) AS cents
    FROM labor_cost_detail GROUP BY ALL
)
SELECT a.empresa, a.employee_id, a.employee_name, a.cuil, a.center_name, a.position_name,
       a.job_type,
       CAST(coalesce(sign(c.cents) * ((abs(c.cents) * 2 + 100) // 200), 0) AS BIGINT) AS cost
FROM current_active_roster a
LEFT JOIN c ON c.empresa = a.empresa AND c.employee_id = a.employee_id AND c.period = a.period
