-- First hospital admissions of 12 to 240 hours, of subjects aged 15 or more.
-- uses: admission_summary
SELECT a.*,
       (year(admittime) - year(dob)
           - (strftime(admittime, '%m%d') < strftime(dob, '%m%d'))::INT)::DOUBLE AS age
FROM admission_summary a JOIN patients USING (subject_id)
WHERE age >= 15 AND visit_id = 1 AND icudur >= 12 AND icudur <= 240
