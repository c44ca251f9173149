-- Cleaned bedside and lab values under their variable's name.
-- uses: judged_events
SELECT icustay_id, variable, charttime, source, itemid, value, replaced
FROM judged_events WHERE variable IS NOT NULL AND value IS NOT NULL
