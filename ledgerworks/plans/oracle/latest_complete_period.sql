-- Latest period with a monthly run in at least five companies.
SELECT periodo AS period FROM (
    SELECT periodo, count(DISTINCT upper(trim(empresa))) AS n
    FROM pay_runs WHERE clase = 3 GROUP BY periodo
) WHERE n >= 5 ORDER BY periodo DESC LIMIT 1
