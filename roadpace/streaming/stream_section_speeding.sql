WITH timely AS ${timely_passages}
SELECT * EXCLUDE (spot_speed, missed_by_radars)
FROM (WITH passages AS (FROM timely) FROM ${section_speeding})
