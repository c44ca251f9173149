-- Each ranged item's replaced share and mean per month, and their change from the month before.
-- uses: variable_readings
SELECT *, replaced_share - lag(replaced_share) OVER item AS share_change,
       value_mean - lag(value_mean) OVER item AS mean_change
FROM (SELECT itemid, variable, date_trunc('month', charttime)::DATE AS month,
             count(*) AS reading_count, count(*) FILTER (replaced) / count(*) AS replaced_share,
             avg(value) FILTER (NOT replaced) AS value_mean
      FROM variable_readings GROUP BY ALL)
WINDOW item AS (PARTITION BY itemid ORDER BY month)
