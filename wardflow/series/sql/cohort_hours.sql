-- Each cohort stay once for every hour from 0 to its length.
-- uses: cohort
SELECT *, unnest(range(icudur + 1)) AS hour_in FROM cohort
