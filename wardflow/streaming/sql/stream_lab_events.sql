-- A drained stream leaves the lab events of all its results.
-- uses: lab_events
SELECT * FROM lab_events
