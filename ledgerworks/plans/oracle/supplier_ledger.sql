-- Positive open balances with their ageing bucket.
-- uses: open_invoices
SELECT empresa, invoice_id, supplier_name, cuit, voucher_type, document_number, date, due_date,
       balance, days_overdue,
       CASE WHEN days_overdue IS NULL OR days_overdue <= 0 THEN 'A Vencer'
            WHEN days_overdue <= 30 THEN '1-30 días' WHEN days_overdue <= 60 THEN '31-60 días'
            WHEN days_overdue <= 90 THEN '61-90 días' WHEN days_overdue <= 180 THEN '91-180 días'
            WHEN days_overdue <= 365 THEN '181d-1 año' ELSE 'Más de 1 año' END AS bucket,
       comment
FROM open_invoices WHERE balance > 0
