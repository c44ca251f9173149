-- Each stay's diagnosis codes by priority; a code stands once per row that it has in ccs_dx.
SELECT subject_id, hadm_id, icustay_id,
       list(icd9_code ORDER BY seq_num, icd9_code NULLS FIRST) AS icd9_codes
FROM icustays
JOIN diagnoses_icd USING (subject_id, hadm_id)
LEFT JOIN ccs_dx USING (icd9_code)
WHERE seq_num IS NOT NULL
GROUP BY ALL
