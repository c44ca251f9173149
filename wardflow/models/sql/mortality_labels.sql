-- The stays that get a risk of death, with their label.
-- uses: cohort
SELECT icustay_id, c.subject_id, c.subject_id % 5 = 0 AS held_out, hospital_expire_flag AS label
FROM cohort c JOIN admissions USING (hadm_id)
WHERE icudur >= 24 AND hospital_expire_flag IN (0, 1)
