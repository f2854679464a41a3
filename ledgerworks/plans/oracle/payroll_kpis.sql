-- Latest people and cost (among periods where each is positive) with the change from the
-- previous such period, and movement totals.
-- uses: economic_period, infer_hires, infer_terminations, stable_headcount, headcount_by_center, headcount_fact, job_types, labor_cost_detail, center_at_month_end, cost_by_center, cost_fact, movements_by_period, payroll_trends
WITH lp AS (
    SELECT people, people - lag(people) OVER (ORDER BY period) AS people_change
    FROM payroll_trends WHERE people > 0 QUALIFY row_number() OVER (ORDER BY period DESC) = 1
), lc AS (
    SELECT cost, cost - lag(cost) OVER (ORDER BY period) AS cost_change
    FROM payroll_trends WHERE cost > 0 QUALIFY row_number() OVER (ORDER BY period DESC) = 1
), mv AS (
    SELECT sum(hires) AS hires, sum(terminations) AS terminations FROM payroll_trends
)
SELECT lp.people AS latest_people, lp.people_change, lc.cost AS latest_cost,
       CAST(lc.cost_change AS DECIMAL(18,2)) AS cost_change,
       CAST(mv.hires AS BIGINT) AS hires, CAST(mv.terminations AS BIGINT) AS terminations
FROM mv LEFT JOIN lp ON true LEFT JOIN lc ON true
