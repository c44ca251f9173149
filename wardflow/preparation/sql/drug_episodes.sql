-- Infusion episodes with both ends inside their stay.
SELECT drug, subject_id, hadm_id, icustay_id, vasonum, starttime, endtime
FROM drug_durations JOIN icustays USING (icustay_id)
WHERE starttime >= intime AND endtime >= intime AND starttime <= outtime AND endtime <= outtime
