-- Monthly people, cost by category and movements, without filters.
-- uses: economic_period, infer_hires, infer_terminations, stable_headcount, headcount_by_center, headcount_fact, job_types, labor_cost_detail, center_at_month_end, cost_by_center, cost_fact, movements_by_period
WITH p AS (
    SELECT period, sum(employees) AS people FROM headcount_fact GROUP BY ALL
), c AS (
    SELECT period, sum(amount) AS cost,
           coalesce(sum(amount) FILTER (WHERE category = 'BRUTO_REMUNERATIVO'), 0) AS rem,
           coalesce(sum(amount) FILTER (WHERE category = 'BRUTO_NO_REMUNERATIVO'), 0) AS nonrem,
           coalesce(sum(amount) FILTER (WHERE category = 'CONTRIBUCION_PATRONAL'), 0) AS contrib
    FROM cost_fact GROUP BY ALL
)
SELECT coalesce(p.period, c.period) AS period, CAST(coalesce(p.people, 0) AS BIGINT) AS people,
       CAST(coalesce(c.cost, 0) AS DECIMAL(18,2)) AS cost,
       CAST(coalesce(c.rem, 0) AS DECIMAL(18,2)) AS bruto_remunerativo,
       CAST(coalesce(c.nonrem, 0) AS DECIMAL(18,2)) AS bruto_no_remunerativo,
       CAST(coalesce(c.contrib, 0) AS DECIMAL(18,2)) AS contribucion_patronal,
       coalesce(m.hires, 0) AS hires, coalesce(m.terminations, 0) AS terminations
FROM p FULL OUTER JOIN c ON c.period = p.period
LEFT JOIN movements_by_period m ON m.period = coalesce(p.period, c.period)
