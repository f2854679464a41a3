-- Point-in-time balance per cheque on account 211300 at 2026-05-31.
SELECT empresa, cheque_num, CAST(sum(importe) AS DECIMAL(18,2)) AS net_amount
FROM (SELECT DISTINCT * REPLACE (upper(trim(empresa)) AS empresa) FROM fund_entries)
WHERE cuenta_cod = 211300 AND cbte_fecha <= DATE '2026-05-31' AND cheque_num > 0
  AND cheque_pag > DATE '2026-05-31'
GROUP BY empresa, cheque_num HAVING sum(importe) < 0
