-- Error-free notes, once for each stay of their admission that they do not come after.
SELECT n.subject_id, hadm_id, s.icustay_id, n.chartdate, n.charttime, n.category, n.description,
       n.text
FROM (SELECT * FROM noteevents WHERE iserror IS NULL) n
JOIN icustays s USING (hadm_id)
WHERE s.intime >= n.chartdate::TIMESTAMP OR s.outtime >= n.charttime
