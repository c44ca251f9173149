-- The stays that get a risk of lasting over three days, with their label.
-- uses: cohort
SELECT icustay_id, subject_id, subject_id % 5 = 0 AS held_out, (icudur > 72)::INT AS label
FROM cohort WHERE icudur >= 24
