-- Open balance and voucher count per ageing bucket present, with the bucket's fixed position.
-- uses: open_invoices, supplier_ledger
SELECT bucket,
       CAST(CASE bucket WHEN 'A Vencer' THEN 1 WHEN '1-30 días' THEN 2 WHEN '31-60 días' THEN 3
            WHEN '61-90 días' THEN 4 WHEN '91-180 días' THEN 5 WHEN '181d-1 año' THEN 6
            WHEN 'Más de 1 año' THEN 7 END AS INTEGER) AS position,
       count(*) AS vouchers, CAST(sum(balance) AS DECIMAL(18,2)) AS balance
FROM supplier_ledger GROUP BY bucket
