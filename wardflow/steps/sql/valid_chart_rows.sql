-- Raw readings that are not marked wrong and have a number.
SELECT * FROM chartevents WHERE coalesce(error, 0) <> 1 AND valuenum IS NOT NULL
