-- Episodes and their hours inside the stay, per treatment and outcome.
WITH judged AS (
    SELECT treatment,
           CASE WHEN starttime IS NULL OR endtime IS NULL OR outtime IS NULL THEN NULL
                ELSE greatest(epoch_us(least(endtime, outtime))
                              - epoch_us(greatest(starttime, intime)), 0)
           END AS inside,
           CASE WHEN intime IS NULL THEN 'no_stay'
                WHEN inside IS NULL THEN 'missing_time'
                WHEN least(starttime, endtime) >= intime AND greatest(starttime, endtime) <= outtime
                    THEN 'kept'
                WHEN inside > 0 THEN 'crosses_stay'
                ELSE 'outside_stay' END AS outcome
    FROM (SELECT drug AS treatment, icustay_id, starttime, endtime FROM drug_durations
          UNION ALL SELECT 'ventilation', icustay_id, starttime, endtime FROM ventilation_durations)
    LEFT JOIN icustays USING (icustay_id)
)
SELECT treatment, outcome, count(*) AS episode_count,
       coalesce(sum(inside), 0) / 3.6e9 AS hours_in_stay
FROM judged GROUP BY ALL
