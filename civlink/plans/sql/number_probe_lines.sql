-- Consecutive ids over all probe rows by arrival.
SELECT row_number() OVER (ORDER BY received_at, batch_id, line_no) AS probe_id, batch_id, line_no FROM probe_records
