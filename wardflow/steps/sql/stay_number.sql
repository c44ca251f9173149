-- Each stay with the number of its entry time among the subject's distinct ones.
SELECT *, (SELECT count(DISTINCT b.intime) FROM icustays b
           WHERE b.subject_id = a.subject_id AND b.intime <= a.intime) AS visit
FROM icustays a
