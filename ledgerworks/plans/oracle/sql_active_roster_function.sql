-- The SQL table function's result for May 2026 is the active roster of that month.
-- uses: economic_period, infer_terminations, active_roster
SELECT * FROM active_roster
