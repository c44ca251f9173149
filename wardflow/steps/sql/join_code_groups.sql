-- Every diagnosis with each group that lists its code.
SELECT d.*, ccs_matched_id FROM diagnoses_icd d LEFT JOIN ccs_dx USING (icd9_code)
