-- Per company and entry day over distinct cash-ledger lines: lines, debits, credits and net.
SELECT empresa, cbte_fecha AS entry_date, count(*) AS lines,
       CAST(coalesce(sum(importe) FILTER (WHERE importe < 0), 0) AS DECIMAL(18,2)) AS debits,
       CAST(coalesce(sum(importe) FILTER (WHERE importe > 0), 0) AS DECIMAL(18,2)) AS credits,
       CAST(coalesce(sum(importe), 0) AS DECIMAL(18,2)) AS net
FROM (SELECT DISTINCT * REPLACE (upper(trim(empresa)) AS empresa) FROM fund_entries)
GROUP BY ALL
