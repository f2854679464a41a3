-- Open balance and voucher count per company, ranked by balance.
-- uses: open_invoices, supplier_ledger
SELECT empresa, count(*) AS vouchers, CAST(sum(balance) AS DECIMAL(18,2)) AS balance,
       CAST(row_number() OVER (ORDER BY sum(balance) DESC, empresa ASC) AS INTEGER) AS rank
FROM supplier_ledger GROUP BY empresa
