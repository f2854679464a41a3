-- Open vouchers: NOT EXISTS over the qualifying payment links.
SELECT upper(trim(p.empresa)) AS empresa, p.codigo AS invoice_id, p.proveedor AS supplier_code,
       p.razonsocial AS supplier_name, p.cuit, p.comprob AS voucher_type,
       CASE p.comprob WHEN 1 THEN 'Factura A' WHEN 2 THEN 'Nota Debito A' WHEN 3 THEN 'Nota Credito A'
            WHEN 6 THEN 'Factura B' WHEN 11 THEN 'Factura C' WHEN 51 THEN 'Factura M'
            WHEN 81 THEN 'Tique Factura A' WHEN 1001 THEN 'Ajuste CtaCte(+)'
            WHEN 1002 THEN 'Ajuste CtaCte(-)' ELSE CAST(p.comprob AS VARCHAR) END AS voucher_name,
       CASE WHEN p.ptoemisor IS NULL OR p.numero IS NULL THEN NULL
            ELSE right('0000' || CAST(p.ptoemisor AS VARCHAR), 4) || '-'
                 || right('00000000' || CAST(p.numero AS VARCHAR), 8) END AS document_number,
       p.fecha AS date, p.vence AS due_date, p.total, p.ctacte AS balance, p.moneda AS currency,
       CAST(DATE '2026-06-15' - p.vence AS INTEGER) AS days_overdue, p.periodo AS period,
       p.comentario AS comment
FROM purchases p
WHERE p.ctacte <> 0
  AND NOT EXISTS (SELECT 1 FROM payment_links l
                  WHERE upper(trim(l.empresa)) = upper(trim(p.empresa)) AND l.compra = p.codigo
                    AND l.fondo IS NOT NULL AND trim(l.fondo) <> '0')
