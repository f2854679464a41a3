-- Cost changes by a full join of each month with the company's month before.
-- uses: labor_cost_with_union
WITH e AS (
    SELECT empresa, period, employee_id, sum(gross_rem + gross_nonrem) AS pay, sum(total_cost) AS cost FROM labor_cost_with_union GROUP BY ALL
), d AS (
    SELECT DISTINCT empresa, period FROM e
), m AS (
    SELECT a.empresa, a.period, max(b.period) AS prev FROM d a JOIN d b ON b.empresa = a.empresa AND b.period < a.period GROUP BY ALL
), c AS (
    SELECT m.prev, e.* FROM e JOIN m ON m.empresa = e.empresa AND m.period = e.period
), o AS (
    SELECT m.empresa, m.period, m.prev, e.employee_id, e.pay, e.cost FROM m JOIN e ON e.empresa = m.empresa AND e.period = m.prev
), f AS (
    SELECT coalesce(c.empresa, o.empresa) AS empresa, coalesce(c.period, o.period) AS period, coalesce(c.prev, o.prev) AS prev,
           c.pay, c.cost, o.pay AS opay, o.cost AS ocost
    FROM c FULL JOIN o ON c.empresa = o.empresa AND c.period = o.period AND c.employee_id = o.employee_id
)
SELECT empresa, period, prev, coalesce(sum(ocost), 0), count(CASE WHEN ocost IS NULL THEN 1 END), count(CASE WHEN cost IS NULL THEN 1 END),
       count(cost + ocost), coalesce(sum(CASE WHEN ocost IS NULL THEN cost END), 0), -coalesce(sum(CASE WHEN cost IS NULL THEN ocost END), 0),
       coalesce(sum(pay - opay), 0), coalesce(sum((cost - pay) - (ocost - opay)), 0),
       coalesce(sum(cost), 0) - coalesce(sum(ocost), 0), coalesce(sum(cost), 0)
FROM f GROUP BY empresa, period, prev
