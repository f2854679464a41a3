-- Hires and terminations per period from January 2024 on, zero where a period has none.
-- uses: economic_period, infer_hires, infer_terminations
WITH h AS (
    SELECT period, count(*) AS hires FROM infer_hires WHERE period >= '202401' GROUP BY ALL
), t AS (
    SELECT termination_period AS period, count(*) AS terminations
    FROM infer_terminations WHERE termination_period >= '202401' GROUP BY ALL
)
SELECT coalesce(h.period, t.period) AS period, coalesce(h.hires, 0) AS hires,
       coalesce(t.terminations, 0) AS terminations
FROM h FULL OUTER JOIN t ON t.period = h.period
