-- Per company, period and centre: distinct employees and category sums, rounded from exact
-- micro-unit totals half away from zero.
-- uses: labor_cost_detail, cost_by_center
WITH u AS (
    SELECT empresa, period, center_code, center_name, employee_id, category,
           CAST(amount * 1000000 AS HUGEINT) AS units
    FROM cost_by_center
), s AS (
    SELECT empresa, period, center_code, center_name,
           count(DISTINCT employee_id) AS employees,
           coalesce(sum(CASE WHEN category = 'BRUTO_REMUNERATIVO' THEN units END), 0) AS rem,
           coalesce(sum(CASE WHEN category = 'BRUTO_NO_REMUNERATIVO' THEN units END), 0) AS nonrem,
           coalesce(sum(CASE WHEN category = 'CONTRIBUCION_PATRONAL' THEN units END), 0) AS contrib
    FROM u GROUP BY ALL
), t AS (
    SELECT *, rem + nonrem + contrib AS total, employees * 10000 AS per FROM s
)
SELECT empresa, period, center_code, center_name, employees,
       CAST(CAST(sign(rem) * (abs(rem) // 10000 + CASE WHEN 2 * (abs(rem) % 10000) >= 10000 THEN 1 ELSE 0 END) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(18,2)) AS gross_rem,
       CAST(CAST(sign(nonrem) * (abs(nonrem) // 10000 + CASE WHEN 2 * (abs(nonrem) % 10000) >= 10000 THEN 1 ELSE 0 END) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(18,2)) AS gross_nonrem,
       CAST(CAST(sign(contrib) * (abs(contrib) // 10000 + CASE WHEN 2 * (abs(contrib) % 10000) >= 10000 THEN 1 ELSE 0 END) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(18,2)) AS employer_cost,
       CAST(CAST(sign(total) * (abs(total) // 10000 + CASE WHEN 2 * (abs(total) % 10000) >= 10000 THEN 1 ELSE 0 END) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(18,2)) AS total_cost,
       CAST(CAST(sign(total) * (abs(total) // per + CASE WHEN 2 * (abs(total) % per) >= per THEN 1 ELSE 0 END) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(18,2)) AS avg_cost_per_employee
FROM t
