-- Issued deferred cheques over distinct ledger lines.
SELECT empresa, lbrfondos AS entry_id, cbte_fecha AS entry_date, cheque_fec AS cheque_date,
       cheque_pag AS due_date, cheque_num, cheque_ord AS payee, nombre AS supplier, cuit,
       cuenta_cod AS account_code, cuenta_nom AS account_name, importe AS amount,
       conciliado AS reconciled
FROM (SELECT DISTINCT * REPLACE (upper(trim(empresa)) AS empresa) FROM fund_entries)
WHERE upper(trim(cbte_nombr)) = 'OPAGO' AND cheque_num > 0 AND importe < 0
  AND contains(lower(cuenta_nom), 'diferido')
