-- Raw readings that preparation drops, with the first reason that applies.
SELECT row_id, c.subject_id, c.icustay_id, charttime, itemid, value, valueuom,
       CASE WHEN error = 1 THEN 'error_flag'
            WHEN valuenum IS NULL THEN 'no_number'
            WHEN s.icustay_id IS NULL THEN 'no_stay'
            WHEN charttime IS NULL THEN 'no_time'
            WHEN outtime IS NULL THEN 'open_stay'
            WHEN charttime < intime THEN 'before_stay'
            WHEN charttime > outtime THEN 'after_stay' END AS reason
FROM chartevents c LEFT JOIN icustays s ON s.icustay_id = c.icustay_id
WHERE reason IS NOT NULL
