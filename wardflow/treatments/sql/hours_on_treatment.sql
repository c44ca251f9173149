-- Minutes on each treatment per stay and clock hour.
-- uses: treatment_courses
SELECT icustay_id, treatment, windowstart, windowstart + INTERVAL 1 HOUR AS windowend,
       sum(epoch_us(least(endtime, windowstart + INTERVAL 1 HOUR))
           - epoch_us(greatest(starttime, windowstart))) / 6e7 AS minutes_on
FROM (SELECT *,
             unnest(range(date_trunc('hour', starttime), endtime, INTERVAL 1 HOUR)) AS windowstart
      FROM treatment_courses)
GROUP BY ALL
