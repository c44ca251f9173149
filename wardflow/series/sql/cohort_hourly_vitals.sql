-- Hourly vitals of the cohort's stays, with readings that have no unit.
-- uses: clean_chart_events, cohort
SELECT subject_id, hadm_id, icustay_id, itemid, valueuom,
       date_trunc('hour', charttime) AS charttime_start,
       date_trunc('hour', charttime) + INTERVAL 1 HOUR AS charttime_end,
       sum(value) AS value_sum, avg(value) AS value_avg, count(*) AS value_count
FROM clean_chart_events
WHERE NOT isnan(value) AND icustay_id IN (SELECT icustay_id FROM cohort)
GROUP BY ALL
