-- Sum, mean and count of the cleaned lab values per stay, item, unit and clock hour.
-- uses: judged_events
SELECT subject_id, hadm_id, icustay_id, itemid, valueuom,
       date_trunc('hour', charttime) AS charttime_start,
       date_trunc('hour', charttime) + INTERVAL 1 HOUR AS charttime_end,
       sum(value) AS value_sum, avg(value) AS value_avg, count(*) AS value_count
FROM judged_events
WHERE source = 'lab' AND NOT isnan(value) AND valueuom IS NOT NULL
GROUP BY ALL
