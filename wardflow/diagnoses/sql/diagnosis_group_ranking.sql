-- The ten most common diagnosis groups among each care unit's cohort stays.
-- uses: cohort
SELECT first_careunit, ccs_matched_id,
       (row_number() OVER (PARTITION BY first_careunit ORDER BY stays DESC, ccs_matched_id))::INT
           AS group_rank,
       stays AS stay_count, stays / unit_stays AS stay_share
FROM (SELECT first_careunit, unit_stays, ccs_matched_id, count(DISTINCT icustay_id) AS stays
      FROM (SELECT *, count(*) OVER (PARTITION BY first_careunit) AS unit_stays FROM cohort)
      JOIN diagnoses_icd USING (subject_id, hadm_id)
      JOIN ccs_dx USING (icd9_code)
      WHERE seq_num IS NOT NULL AND ccs_matched_id IS NOT NULL
      GROUP BY ALL)
QUALIFY group_rank <= 10
