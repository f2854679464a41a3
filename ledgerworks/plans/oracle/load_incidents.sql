-- A failed attempt belongs to the incident that follows its table's last good load.
WITH l AS (
    SELECT codigo, upper(tabla_nombre) AS t, fecha_inicio AS f, upper(estado) AS s, list_transform(columnas, lambda x: upper(x)) AS c,
           upper(regexp_extract(mensaje_error, '(?is)invalid column name[^'']*''([^'']*)''', 1)) AS m
    FROM load_log WHERE upper(estado) IN ('OK', 'ERROR') AND fecha_inicio IS NOT NULL
), n AS (
    SELECT *, row_number() OVER (PARTITION BY t ORDER BY f, codigo) AS r FROM l
), e AS (
    SELECT n.t, n.r, n.codigo, n.f, n.m, max(o.r) AS ok FROM n LEFT JOIN n o ON o.t = n.t AND o.s = 'OK' AND o.r < n.r WHERE n.s = 'ERROR' GROUP BY ALL
), i AS (
    SELECT t, ok, min(r) AS first, max(r) AS last, count(*) AS attempts, list_sort(list(DISTINCT nullif(m, ''))) AS names FROM e GROUP BY t, ok
), k AS (
    SELECT t, c FROM n WHERE c IS NOT NULL AND r = (SELECT max(r) FROM n x WHERE x.t = n.t AND x.c IS NOT NULL)
)
SELECT b.codigo AS first_load_id, i.t AS table_name, b.f AS started_at, i.attempts, g.f AS last_good_at, a.f AS mended_at,
       nullif(array_to_string(i.names, ', '), '') AS missing_columns,
       nullif(array_to_string(list_filter(i.names, lambda x: NOT coalesce(list_contains(k.c, x), false)), ', '), '') AS to_add
FROM i JOIN n b ON b.t = i.t AND b.r = i.first LEFT JOIN n g ON g.t = i.t AND g.r = i.ok
LEFT JOIN n a ON a.t = i.t AND a.r = i.last + 1 LEFT JOIN k ON k.t = i.t
