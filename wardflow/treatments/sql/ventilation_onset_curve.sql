-- The Kaplan-Meier share of each care unit's cohort stays that is still free of ventilation.
-- uses: cohort, ventilation_episodes
WITH times AS (
    SELECT first_careunit, min(starttime) IS NOT NULL AS onset,
           coalesce(date_sub('hour', intime, min(starttime)), icudur) AS hour_in
    FROM cohort LEFT JOIN ventilation_episodes USING (icustay_id)
    GROUP BY icustay_id, first_careunit, intime, icudur
), counts AS (
    SELECT first_careunit, hour_in,
           (sum(count(*)) OVER (PARTITION BY first_careunit ORDER BY hour_in DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (onset) AS onset_count, count(*) FILTER (NOT onset) AS censored_count
    FROM times GROUP BY first_careunit, hour_in
)
SELECT *, product(1 - onset_count / at_risk)
    OVER (PARTITION BY first_careunit ORDER BY hour_in) AS free_share
FROM counts
