-- Job type per distinct position name, with the keyword groups as regular expressions.
SELECT puestonom AS position_name,
       CASE WHEN regexp_matches(lower(puestonom), 'cocin|cocinero|bacher|lavacop|pastel|panad') THEN 'COCINA'
            WHEN regexp_matches(lower(puestonom),
                 'camarer|sommel|cajer|maitre|hostess|mozo|runner|encargado de sector|encargado/a de sector|jefe de servicio|at\..*cliente|atencion.*cliente|barra|bartender|coctel')
            THEN 'SERVICIO' ELSE 'OTROS' END AS job_type
FROM (SELECT DISTINCT puestonom FROM position_history WHERE puestonom IS NOT NULL)
