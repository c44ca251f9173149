-- The twenty readings that arrived first.
SELECT * FROM chartevents ORDER BY row_id LIMIT 20
