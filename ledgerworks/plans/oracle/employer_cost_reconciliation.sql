-- Employer costs declared and charged, matched per company and month by a full join.
-- uses: labor_cost_with_union
WITH declared AS (
    SELECT upper(trim(empresa)) AS empresa, periodo AS period,
           sum(coalesce(ss_contrib, 0) + coalesce(os_contrib, 0) + coalesce(renatre_co, 0)
               + coalesce(lrt_apagar, 0) + coalesce(scvo_apag, 0)) AS social
    FROM declarations GROUP BY ALL
), owed AS (
    SELECT upper(trim(empresa)) AS empresa, periodo AS period, sum(coalesce(total, 0)) AS unions
    FROM union_costs GROUP BY ALL
), charged AS (
    SELECT empresa, period, sum(social_cost) AS social_charged, sum(union_cost) AS union_charged
    FROM labor_cost_with_union GROUP BY ALL
), x AS (
    SELECT empresa, period, coalesce(social, 0) AS sd, coalesce(social_charged, 0) AS sc,
           coalesce(unions, 0) AS ud, coalesce(union_charged, 0) AS uc
    FROM declared FULL JOIN owed USING (empresa, period) FULL JOIN charged USING (empresa, period)
)
SELECT empresa, period, CAST(sd AS DECIMAL(18,2)), CAST(sc AS DECIMAL(18,2)), CAST(sd - sc AS DECIMAL(18,2)),
       CAST(ud AS DECIMAL(18,2)), CAST(uc AS DECIMAL(18,2)), CAST(ud - uc AS DECIMAL(18,2))
FROM x
