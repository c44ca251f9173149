-- Raw notes whose error flag was never set.
SELECT * FROM noteevents WHERE iserror IS NULL
