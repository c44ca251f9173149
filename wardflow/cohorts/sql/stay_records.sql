-- One nested record per cohort stay.
-- uses: cohort, diagnosis_codes, treatment_courses, stay_notes
SELECT c.subject_id, c.hadm_id, c.icustay_id, coalesce(d.icd9_codes, []) AS icd9_codes,
       (SELECT coalesce(list(struct_pack(starttime, treatment, endtime)
                             ORDER BY starttime, treatment), [])
        FROM treatment_courses t WHERE t.icustay_id = c.icustay_id) AS courses,
       (SELECT coalesce(list(struct_pack(chartdate, charttime, category, text)
                             ORDER BY chartdate NULLS FIRST, charttime NULLS FIRST,
                                      category NULLS FIRST, text NULLS FIRST), [])
        FROM stay_notes n WHERE n.icustay_id = c.icustay_id) AS notes
FROM cohort c LEFT JOIN diagnosis_codes d ON d.icustay_id = c.icustay_id
