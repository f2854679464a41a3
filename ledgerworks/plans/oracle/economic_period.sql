-- Economic month of each pay run, with the month read by a first-rule-wins lookup table.
WITH rules(pos, pat, m) AS (
    VALUES (1, 'enero', 1), (2, 'febrero', 2), (3, 'marzo', 3), (4, 'abril', 4), (5, 'mayo', 5),
           (6, 'junio', 6), (7, 'julio', 7), (8, 'agosto', 8), (9, 'septiembre', 9),
           (10, 'setiembre', 9), (11, 'octubre', 10), (12, 'noviembre', 11), (13, 'diciembre', 12),
           (14, 'ene([ \-.,/0-9]|$)', 1), (15, 'feb([ \-.,/0-9]|$)', 2), (16, 'mar([ \-.,/0-9]|$)', 3),
           (17, 'abr([ \-.,/0-9]|$)', 4), (18, 'may([ \-.,/0-9]|$)', 5), (19, 'jun([ \-.,/0-9]|$)', 6),
           (20, 'jul([ \-.,/0-9]|$)', 7), (21, 'ago([ \-.,/0-9]|$)', 8), (22, 'sep([ \-.,/0-9]|$)', 9),
           (23, 'set([ \-.,/0-9]|$)', 9), (24, 'oct([ \-.,/0-9]|$)', 10), (25, 'nov([ \-.,/0-9]|$)', 11),
           (26, 'dic([ \-.,/0-9]|$)', 12)
), r AS (
    SELECT upper(trim(empresa)) AS empresa, codigo, periodo, clase, comentario,
           CAST(regexp_extract(comentario, '20[0-9][0-9]') AS VARCHAR) AS y
    FROM pay_runs
), m AS (
    SELECT r.codigo, min_by(rules.m, rules.pos) AS month
    FROM r JOIN rules ON regexp_matches(lower(r.comentario), rules.pat)
    GROUP BY r.codigo
), p AS (
    SELECT r.empresa, r.codigo AS run_id, r.periodo AS period, r.clase AS run_class,
           r.comentario AS comment, CAST(nullif(r.y, '') AS INTEGER) AS parsed_year,
           CAST(m.month AS INTEGER) AS parsed_month,
           coalesce(contains(lower(r.comentario), 'final'), false) AS fin
    FROM r LEFT JOIN m ON m.codigo = r.codigo
), e AS (
    SELECT *, CASE WHEN fin AND parsed_year IS NOT NULL AND parsed_month IS NOT NULL
                   THEN printf('%04d%02d', parsed_year, parsed_month)
                   WHEN run_class = 5
                   THEN strftime(strptime(period || '01', '%Y%m%d') - INTERVAL 1 MONTH, '%Y%m')
                   ELSE period END AS economic_period
    FROM p
)
SELECT empresa, run_id, period, run_class, comment, parsed_year, parsed_month, economic_period,
       (economic_period <> period OR coalesce(run_class = 5, false)) AS shifted
FROM e
