WITH timely AS ${timely_passages}
SELECT *
FROM (WITH passages AS (FROM timely) FROM ${average_speed_daily})
