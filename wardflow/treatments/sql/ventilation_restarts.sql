-- Each course of ventilation within a stay, with the pause before the stay's next one.
-- uses: clipped_episodes
WITH marked AS (
    SELECT *, coalesce(starttime > max(endtime) OVER earlier, true) AS opens
    FROM clipped_episodes WHERE treatment = 'ventilation'
    WINDOW earlier AS (PARTITION BY icustay_id ORDER BY starttime
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), courses AS (
    SELECT icustay_id, course_no, min(starttime) AS starttime, max(endtime) AS endtime
    FROM (SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY icustay_id ORDER BY starttime) AS course_no
          FROM marked)
    GROUP BY ALL
)
SELECT icustay_id, course_no, starttime, endtime,
       (epoch_us(lead(starttime) OVER stay) - epoch_us(endtime)) / 3.6e9 AS pause_hours,
       coalesce(pause_hours <= 48, false) AS restarted
FROM courses
WINDOW stay AS (PARTITION BY icustay_id ORDER BY starttime)
