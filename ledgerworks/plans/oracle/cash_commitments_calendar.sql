-- Amounts due per company and month, with a self-join for the running net.
-- uses: supplier_ledger, own_cheque_portfolio
WITH due AS (
    SELECT empresa, strftime(due_date, '%Y%m') AS due_period, balance AS inv, 0 AS own, 0 AS rec FROM supplier_ledger
    UNION ALL
    SELECT empresa, strftime(due_date, '%Y%m'), 0, -net_amount, 0 FROM own_cheque_portfolio
    UNION ALL
    SELECT upper(trim(empresa)), strftime(vencim, '%Y%m'), 0, 0, importe FROM received_cheques WHERE importe > 0
), months AS (
    SELECT empresa, due_period, CAST(sum(inv) AS DECIMAL(18,2)) AS invoices_due,
           CAST(sum(own) AS DECIMAL(18,2)) AS own_cheques_due,
           CAST(sum(rec) AS DECIMAL(18,2)) AS cheques_to_collect
    FROM due GROUP BY ALL
)
SELECT m.empresa, m.due_period, m.invoices_due, m.own_cheques_due, m.cheques_to_collect,
       CAST(m.cheques_to_collect - m.invoices_due - m.own_cheques_due AS DECIMAL(18,2)) AS net,
       CAST(sum(b.cheques_to_collect - b.invoices_due - b.own_cheques_due) AS DECIMAL(18,2)) AS running_net
FROM months m JOIN months b
  ON b.empresa = m.empresa AND coalesce(b.due_period, '999999') <= coalesce(m.due_period, '999999')
GROUP BY ALL
