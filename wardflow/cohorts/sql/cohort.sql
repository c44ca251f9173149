-- First stays of 12 to 240 hours, of subjects aged 15 or more.
-- uses: static_variables
SELECT * FROM static_variables WHERE age >= 15 AND visit = 1 AND icudur >= 12 AND icudur <= 240
