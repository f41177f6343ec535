SELECT passage_day, count(*) AS legs, count(*) FILTER (to_time::DATE > passage_day) AS cut_at_midnight,
       count(*) FILTER (from_time < noon AND to_time >= noon) AS cut_at_noon,
       count(*) FILTER (to_time::DATE = passage_day AND to_time::TIME > TIME '23:59:59') AS in_last_second
FROM (SELECT *, from_time::DATE AS passage_day, passage_day + INTERVAL 12 HOUR AS noon FROM ${legs})
GROUP BY ALL
