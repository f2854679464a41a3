-- Outstanding own deferred cheques, netted per company, cheque and account.
WITH l AS (
    SELECT DISTINCT * REPLACE (upper(trim(empresa)) AS empresa) FROM fund_entries
), g AS (
    SELECT empresa, cheque_num, cuenta_cod AS account_code, max(cuenta_nom) AS account_name,
           min(CASE WHEN importe < 0 THEN cbte_fecha END) AS first_entry_date,
           min(cheque_fec) AS cheque_date, min(cheque_pag) AS due_date,
           max(cheque_ord) AS payee, max(nombre) AS supplier, max(cuit) AS cuit,
           sum(importe) AS net, max(conciliado) AS reconciled
    FROM l
    WHERE cheque_num > 0 AND (lower(cuenta_nom) LIKE '%diferido%pagar%'
                              OR lower(cuenta_nom) LIKE '%pago diferido%')
    GROUP BY empresa, cheque_num, cuenta_cod
    HAVING sum(importe) < 0
)
SELECT empresa, cheque_num, account_code, account_name, first_entry_date, cheque_date, due_date,
       strftime(due_date, '%Y%m') AS due_period, payee, supplier, cuit,
       CAST(net AS DECIMAL(18,2)) AS net_amount, reconciled,
       CAST(due_date - DATE '2026-06-15' AS INTEGER) AS days_to_maturity,
       CASE WHEN due_date IS NULL THEN '8. +90 dias'
            WHEN due_date - DATE '2026-06-15' < 0 THEN '1. Vencido'
            WHEN due_date - DATE '2026-06-15' = 0 THEN '2. Vence hoy'
            WHEN due_date - DATE '2026-06-15' <= 7 THEN '3. 1-7 dias'
            WHEN due_date - DATE '2026-06-15' <= 15 THEN '4. 8-15 dias'
            WHEN due_date - DATE '2026-06-15' <= 30 THEN '5. 16-30 dias'
            WHEN due_date - DATE '2026-06-15' <= 60 THEN '6. 31-60 dias'
            WHEN due_date - DATE '2026-06-15' <= 90 THEN '7. 61-90 dias'
            ELSE '8. +90 dias' END AS bucket
FROM g
