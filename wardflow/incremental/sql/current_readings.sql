-- The winning entry of each reading, unless it is marked wrong.
SELECT icustay_id, itemid, charttime, row_id, storetime, value, valueuom,
       count(*) OVER reading AS entry_count
FROM (SELECT DISTINCT * FROM chartevents WHERE icustay_id IS NOT NULL AND charttime IS NOT NULL)
WINDOW reading AS (PARTITION BY icustay_id, itemid, charttime)
QUALIFY row_number() OVER (reading ORDER BY storetime DESC NULLS LAST, row_id DESC) = 1
    AND coalesce(error, 0) <> 1
