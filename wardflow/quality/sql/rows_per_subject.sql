-- Each subject's stays that have diagnoses.
-- uses: diagnosis_codes
SELECT subject_id, count(*) AS row_count FROM diagnosis_codes GROUP BY subject_id
