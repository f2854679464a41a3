-- Exits per termination month and reason, every reason listed for each month with exits.
-- uses: economic_period, infer_terminations
WITH reasons(reason) AS (VALUES ('FALLECIMIENTO'), ('FUERZA_MAYOR'), ('DESPIDO_SIN_CAUSA'), ('RENUNCIA_O_MUTUO')),
periods AS (SELECT DISTINCT termination_period AS period FROM infer_terminations)
SELECT p.period, r.reason, count(t.employee_id) AS exits
FROM periods p CROSS JOIN reasons r
LEFT JOIN infer_terminations t ON t.termination_period = p.period AND t.reason = r.reason
GROUP BY ALL
