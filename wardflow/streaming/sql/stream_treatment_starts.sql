-- The drained streams leave the hourly starts of all their episodes.
-- uses: hourly_interventions
SELECT * FROM hourly_interventions
