-- Per care unit, how soon after their observation the valid readings of its stays are entered.
SELECT first_careunit, count(*) AS reading_count,
       avg((storetime < charttime)::INT) AS early_share,
       avg((storetime <= charttime + INTERVAL 1 HOUR)::INT) AS within_1h_share,
       avg((storetime <= charttime + INTERVAL 6 HOUR)::INT) AS within_6h_share,
       avg((storetime <= charttime + INTERVAL 24 HOUR)::INT) AS within_24h_share,
       max(epoch_us(storetime) - epoch_us(charttime)) / 3.6e9 AS longest_hours
FROM chartevents JOIN icustays USING (icustay_id)
WHERE charttime BETWEEN intime AND outtime AND storetime IS NOT NULL
  AND coalesce(error, 0) <> 1 AND valuenum IS NOT NULL
GROUP BY first_careunit
