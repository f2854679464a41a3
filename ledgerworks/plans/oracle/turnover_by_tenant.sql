-- Turnover per company from January to May 2026 over the summed monthly headcount.
-- uses: stable_headcount, infer_hires
WITH hc AS (
    SELECT empresa, count(DISTINCT period) AS months, count(*) AS headcount_sum
    FROM stable_headcount WHERE period BETWEEN '202601' AND '202605' GROUP BY ALL
), h AS (
    SELECT empresa, count(*) AS hires FROM infer_hires
    WHERE period BETWEEN '202601' AND '202605' GROUP BY ALL
), t AS (
    SELECT empresa, count(*) AS exits FROM infer_terminations
    WHERE termination_period BETWEEN '202601' AND '202605' GROUP BY ALL
), j AS (
    SELECT hc.*, coalesce(h.hires, 0) AS hires, coalesce(t.exits, 0) AS exits
    FROM hc LEFT JOIN h ON h.empresa = hc.empresa LEFT JOIN t ON t.empresa = hc.empresa
)
SELECT empresa, CAST(months AS INTEGER) AS months, headcount_sum,
       CAST(((headcount_sum * 10 * 2 + months) // (2 * months)) / 10.0 AS DECIMAL(9,1)) AS mean_headcount,
       hires, exits, hires - exits AS net,
       CAST(((exits * 10000 * 2 + headcount_sum) // (2 * headcount_sum)) / 100.0 AS DECIMAL(9,2)) AS exit_rate_pct
FROM j
