-- Eleven checks of the raw tables.
SELECT 'admission_reversed' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (dischtime < admittime) AS failed_rows
FROM admissions
UNION ALL
SELECT 'stay_without_admission', count(*), count(*) - count(admittime)
FROM icustays LEFT JOIN admissions USING (subject_id, hadm_id)
UNION ALL
SELECT 'stay_open', count(*), count(*) - count(outtime) FROM icustays
UNION ALL
SELECT 'stay_reversed', count(*), count(*) FILTER (outtime < intime) FROM icustays
UNION ALL
SELECT 'stay_overlap', count(*), count(*) FILTER (EXISTS (
    SELECT 1 FROM icustays b
    WHERE b.subject_id = a.subject_id AND b.icustay_id <> a.icustay_id
      AND b.intime < a.outtime AND b.outtime > a.intime))
FROM icustays a
UNION ALL
SELECT 'chart_without_stay', count(*), count(*) - count(intime)
FROM chartevents LEFT JOIN icustays USING (icustay_id)
UNION ALL
SELECT 'chart_wrong_subject', count(*), count(*) FILTER (c.subject_id <> s.subject_id)
FROM chartevents c LEFT JOIN icustays s USING (icustay_id)
UNION ALL
SELECT 'chart_unknown_item', count(*),
       count(*) - count(*) FILTER (itemid IN (SELECT itemid FROM d_items))
FROM chartevents
UNION ALL
SELECT 'chart_redelivered', count(*), count(*) - count(DISTINCT row_id) FROM chartevents
UNION ALL
SELECT 'lab_without_admission', count(*),
       count(*) - count(*) FILTER (hadm_id IN (SELECT hadm_id FROM admissions))
FROM labevents
UNION ALL
SELECT 'code_without_group', count(*),
       count(*) - count(*) FILTER (icd9_code IN (SELECT icd9_code FROM ccs_dx))
FROM diagnoses_icd
