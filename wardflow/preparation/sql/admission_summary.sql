-- Day, whole hours in hospital and visit number of each admission.
SELECT row_id, subject_id, hadm_id, ethnicity, diagnosis, a.admittime::DATE AS admittime,
       date_sub('hour', a.admittime, a.dischtime) AS icudur,
       (SELECT count(DISTINCT b.admittime) FROM admissions b
        WHERE b.subject_id = a.subject_id AND b.admittime <= a.admittime) AS visit_id
FROM admissions a
