-- Monthly turnover over the stable headcount, with the exit rate rounded from integers.
-- uses: stable_headcount, infer_hires
WITH hc AS (
    SELECT period, count(*) AS headcount FROM stable_headcount GROUP BY ALL
), h AS (
    SELECT period, count(*) FILTER (WHERE hire_type = 'ALTA_NUEVA') AS new_hires,
           count(*) FILTER (WHERE hire_type = 'REINGRESO') AS rehires
    FROM infer_hires GROUP BY ALL
), t AS (
    SELECT termination_period AS period, count(*) AS exits FROM infer_terminations GROUP BY ALL
), j AS (
    SELECT hc.period, hc.headcount, coalesce(h.new_hires, 0) AS new_hires,
           coalesce(h.rehires, 0) AS rehires, coalesce(t.exits, 0) AS exits
    FROM hc LEFT JOIN h ON h.period = hc.period LEFT JOIN t ON t.period = hc.period
)
SELECT period, headcount, new_hires, rehires, exits, new_hires + rehires - exits AS net,
       CAST(((exits * 10000 * 2 + headcount) // (2 * headcount)) / 100.0 AS DECIMAL(9,2)) AS exit_rate_pct
FROM j
