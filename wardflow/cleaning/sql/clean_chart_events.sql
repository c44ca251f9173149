-- Bedside events with implausible values replaced.
-- uses: judged_events
SELECT subject_id, hadm_id, icustay_id, charttime, itemid, value, valueuom
FROM judged_events WHERE source = 'chart'
