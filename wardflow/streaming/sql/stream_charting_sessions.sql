-- Each stay's runs of readings that are at most four hours apart.
-- uses: chart_events
WITH marked AS (
    SELECT *, charttime > lag(charttime) OVER stay + INTERVAL 4 HOUR AS opens
    FROM chart_events WINDOW stay AS (PARTITION BY icustay_id ORDER BY charttime)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY icustay_id ORDER BY charttime) AS number
    FROM marked
)
SELECT icustay_id, min(charttime) AS session_start, max(charttime) AS session_end,
       count(*) AS reading_count
FROM numbered GROUP BY icustay_id, number
