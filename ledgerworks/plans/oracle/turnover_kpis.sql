-- Headline turnover from January to May 2026, the rate taken over the rounded mean headcount.
-- uses: turnover_monthly
WITH m AS (
    SELECT sum(new_hires + rehires) AS hires, sum(exits) AS exits, sum(headcount) AS hc,
           count(*) AS n
    FROM turnover_monthly WHERE period BETWEEN '202601' AND '202605'
), r AS (
    SELECT hires, exits, (2 * hc + n) // (2 * n) AS mean_headcount FROM m
)
SELECT CAST(hires AS BIGINT) AS hires, CAST(exits AS BIGINT) AS exits,
       CAST(hires - exits AS BIGINT) AS net, CAST(mean_headcount AS BIGINT) AS mean_headcount,
       CAST(CASE WHEN mean_headcount = 0 THEN 0
                 ELSE ((exits * 10000 * 2 + mean_headcount) // (2 * mean_headcount)) / 100.0 END
            AS DECIMAL(9,2)) AS exit_rate_pct
FROM r
