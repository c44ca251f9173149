-- Overlapping or touching episodes of a stay and treatment, united and numbered.
-- uses: treatment_episodes
WITH marked AS (
    SELECT *, coalesce(starttime > max(endtime) OVER earlier, true) AS opens
    FROM treatment_episodes WHERE starttime < endtime
    WINDOW earlier AS (PARTITION BY icustay_id, treatment ORDER BY starttime
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY icustay_id, treatment ORDER BY starttime) AS course_no
    FROM marked
)
SELECT icustay_id, treatment, course_no, min(starttime) AS starttime, max(endtime) AS endtime,
       count(*) AS episode_count
FROM numbered GROUP BY ALL
