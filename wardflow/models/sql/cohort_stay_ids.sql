-- The stays that get a phenotype.
-- uses: cohort
SELECT icustay_id FROM cohort
