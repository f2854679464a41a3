-- The 30 suppliers (by CUIT digits) with the largest open balance across companies.
-- uses: open_invoices, supplier_ledger
WITH s AS (
    SELECT regexp_replace(cuit, '[^0-9]', '', 'g') AS cuit, max(trim(supplier_name)) AS name,
           count(DISTINCT empresa) AS companies, count(*) AS vouchers,
           CAST(sum(balance) AS DECIMAL(18,2)) AS balance
    FROM supplier_ledger
    WHERE cuit IS NOT NULL AND regexp_replace(cuit, '[^0-9]', '', 'g') <> ''
    GROUP BY 1
)
SELECT *, CAST(row_number() OVER (ORDER BY balance DESC, cuit ASC) AS INTEGER) AS rank
FROM s ORDER BY balance DESC, cuit ASC LIMIT 30
