-- Yearly mean arrival delay of AA, DL, UA and WN over 2009-2018, unmerged.
SELECT op_carrier, year, avg(arr_delay) AS avg_arr_delay
FROM flights
WHERE year BETWEEN 2009 AND 2018 AND op_carrier IN ('AA', 'DL', 'UA', 'WN')
GROUP BY op_carrier, year
