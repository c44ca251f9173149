-- Each cleaned bedside event once, by its row_id.
-- uses: judged_events
SELECT DISTINCT row_id, subject_id, hadm_id, icustay_id, charttime, itemid, value, valueuom
FROM judged_events WHERE source = 'chart'
