-- Distinct employees with a payslip line in April or May 2026 and no centre in force.
-- uses: center_at_month_end, payslip_detail
SELECT DISTINCT empresa, employee_id, employee_name, cuil
FROM payslip_detail
WHERE period BETWEEN '202604' AND '202605' AND center_codes = 'Sin asignar'
