-- Open balance, voucher count and share of the total balance per voucher type name.
-- uses: open_invoices, supplier_ledger
WITH t AS (
    SELECT coalesce(o.voucher_name, 'Sin clasificar') AS voucher_name, count(*) AS vouchers,
           sum(CAST(round(s.balance * 100) AS HUGEINT)) AS bal_c
    FROM supplier_ledger s JOIN open_invoices o ON o.empresa = s.empresa AND o.invoice_id = s.invoice_id
    GROUP BY 1
), w AS (SELECT t.*, sum(bal_c) OVER () AS tot_c FROM t)
SELECT voucher_name, vouchers, CAST(bal_c / 100.0 AS DECIMAL(18,2)) AS balance,
       CAST(CASE WHEN tot_c = 0 THEN 0
                 ELSE sign(bal_c * tot_c) * ((abs(bal_c) * 100 * 2 + abs(tot_c)) // (2 * abs(tot_c))) END
            AS INTEGER) AS share_pct
FROM w
