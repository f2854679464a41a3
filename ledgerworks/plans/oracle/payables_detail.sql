-- The first 500 open vouchers due in 2025 or 2026, most overdue first, with the full count.
-- uses: open_invoices, supplier_ledger
WITH m AS (
    SELECT * FROM supplier_ledger WHERE year(due_date) IN (2025, 2026)
), r AS (
    SELECT *, row_number() OVER (ORDER BY days_overdue DESC NULLS LAST, balance DESC, invoice_id ASC) AS pos
    FROM m
)
SELECT CAST(pos AS INTEGER) AS position, empresa, invoice_id, supplier_name, cuit, document_number,
       due_date, balance, days_overdue, bucket,
       CASE WHEN days_overdue > 90 THEN 'vencida' WHEN days_overdue > 0 THEN 'reciente'
            ELSE 'vigente' END AS status,
       (SELECT count(*) FROM m) AS matches
FROM r WHERE pos <= 500
