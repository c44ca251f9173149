-- A drained stream leaves the hourly vitals of all its readings.
-- uses: hourly_vitals
SELECT * FROM hourly_vitals
