-- The stored labour cost after a 24-month refresh from an empty table: July 2024 onward.
-- uses: center_at_month_end, labor_cost_detail
SELECT * FROM labor_cost_detail WHERE period >= '202407'
