-- Headline payables figures over the ledger.
-- uses: open_invoices, supplier_ledger
SELECT CAST(coalesce(sum(balance), 0) AS DECIMAL(18,2)) AS balance, count(*) AS vouchers,
       count(DISTINCT nullif(regexp_replace(cuit, '[^0-9]', '', 'g'), '')) AS suppliers,
       count(DISTINCT empresa) AS companies,
       CAST(coalesce(sum(balance) FILTER (WHERE days_overdue > 0), 0) AS DECIMAL(18,2)) AS overdue_balance,
       count(*) FILTER (WHERE days_overdue > 0) AS overdue_vouchers,
       avg(days_overdue) FILTER (WHERE days_overdue > 0) AS mean_days_overdue
FROM supplier_ledger
