-- The part of each raw episode that lies in its stay, and whether it goes on afterwards.
SELECT treatment, icustay_id, greatest(e.starttime, intime) AS starttime,
       least(e.endtime, outtime) AS endtime, coalesce(e.endtime > outtime, false) AS goes_on
FROM (SELECT drug AS treatment, icustay_id, starttime, endtime FROM drug_durations
      UNION ALL SELECT 'ventilation', icustay_id, starttime, endtime FROM ventilation_durations) e
JOIN icustays USING (icustay_id)
WHERE e.starttime < e.endtime AND greatest(e.starttime, intime) < least(e.endtime, outtime)
