-- Per item, what is left after repeatedly trimming values beyond four standard deviations.
-- uses: chart_events
WITH RECURSIVE finite AS (
    SELECT itemid, value FROM chart_events WHERE isfinite(value)
), steps AS (
    SELECT itemid, count(*) AS value_count, count(*) AS kept_count, 0 AS rounds,
           min(value) AS valid_low, max(value) AS valid_high, avg(value) AS impute,
           stddev_pop(value) AS spread
    FROM finite GROUP BY itemid HAVING count(*) >= 30
    UNION ALL
    SELECT itemid, s.value_count, count(*), s.rounds + 1, min(value), max(value), avg(value),
           stddev_pop(value)
    FROM steps s JOIN finite USING (itemid)
    WHERE value BETWEEN s.valid_low AND s.valid_high
      AND abs(value - s.impute) - 4 * s.spread <= 1e-9
    GROUP BY itemid, s.value_count, s.kept_count, s.rounds
    HAVING count(*) < s.kept_count
)
SELECT * EXCLUDE (spread) FROM steps QUALIFY rounds = max(rounds) OVER (PARTITION BY itemid)
