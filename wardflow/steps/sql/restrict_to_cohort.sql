-- Raw lab results of the admission-level cohort.
-- uses: admission_cohort
SELECT * FROM labevents WHERE hadm_id IN (SELECT hadm_id FROM admission_cohort)
