SELECT *, (count_if(NOT continues) OVER (PARTITION BY plate ORDER BY to_time, to_site))::BIGINT AS trip_no
FROM (SELECT *, coalesce(micros <= 1800000000, false) AS continues FROM ${steps})
