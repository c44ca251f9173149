-- Each finished stay with the subject's next one.
SELECT a.icustay_id, a.subject_id, b.icustay_id AS next_icustay_id,
       (epoch_us(b.intime) - epoch_us(a.outtime)) / 3.6e9 AS gap_hours,
       a.hadm_id = b.hadm_id AS same_admission, coalesce(gap_hours <= 720, false) AS within_30_days
FROM icustays a LEFT JOIN icustays b ON b.subject_id = a.subject_id AND b.intime > a.outtime
WHERE a.outtime >= a.intime
QUALIFY row_number() OVER (PARTITION BY a.icustay_id ORDER BY b.intime, b.icustay_id) = 1
