-- Issued deferred cheques still pending on 31 May 2026, ranked by due date.
-- uses: issued_deferred_cheques
WITH p AS (
    SELECT * FROM issued_deferred_cheques
    WHERE due_date > DATE '2026-05-31' AND (reconciled IS NULL OR reconciled > DATE '2026-05-31')
)
SELECT empresa, cheque_num, entry_date, due_date, payee, supplier, amount, reconciled,
       CAST(date_diff('day', DATE '2026-05-31', due_date) AS INTEGER) AS days_remaining,
       row_number() OVER (ORDER BY due_date, supplier, cheque_num, entry_id) AS rank
FROM p
