-- Ventilation episodes with both ends inside their stay.
SELECT subject_id, hadm_id, icustay_id, ventnum, starttime, endtime
FROM ventilation_durations JOIN icustays USING (icustay_id)
WHERE starttime >= intime AND endtime >= intime AND starttime <= outtime AND endtime <= outtime
