-- The latest and the previous bedside reading per stay and variable.
-- uses: judged_events
WITH instants AS (
    SELECT * FROM judged_events
    WHERE source = 'chart' AND variable IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY icustay_id, variable, charttime ORDER BY row_id DESC) = 1
)
SELECT icustay_id, variable, charttime, value, replaced,
       lead(charttime) OVER newest_first AS previous_time,
       lead(value) OVER newest_first AS previous_value
FROM instants
WINDOW newest_first AS (PARTITION BY icustay_id, variable ORDER BY charttime DESC)
QUALIFY row_number() OVER newest_first = 1
