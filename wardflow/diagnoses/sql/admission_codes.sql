-- The distinct codes of each admission, with the number of admissions that have the code.
SELECT hadm_id, icd9_code AS code, count(*) OVER (PARTITION BY icd9_code) AS n
FROM diagnoses_icd WHERE seq_num IS NOT NULL AND icd9_code IS NOT NULL
GROUP BY hadm_id, icd9_code
