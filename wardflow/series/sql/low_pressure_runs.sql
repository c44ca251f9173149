-- Runs of pressures below 65, at most two hours apart, that last at least 30 minutes.
-- uses: pressure_points
WITH marked AS (
    SELECT *, coalesce(lag(value) OVER stay < 65
                       AND charttime <= lag(charttime) OVER stay + INTERVAL 2 HOUR, false)
                           AS continues
    FROM pressure_points WINDOW stay AS (PARTITION BY icustay_id ORDER BY charttime)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues)
        OVER (PARTITION BY icustay_id ORDER BY charttime) AS run
    FROM marked WHERE value < 65
)
SELECT icustay_id, min(charttime) AS run_start, max(charttime) AS run_end, count(*) AS point_count,
       min(value) AS lowest_value
FROM numbered GROUP BY icustay_id, run
HAVING run_end >= run_start + INTERVAL 30 MINUTE
