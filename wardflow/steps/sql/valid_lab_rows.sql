-- Raw lab results above zero.
SELECT * FROM labevents WHERE valuenum > 0 AND NOT isnan(valuenum)
