SELECT * FROM ${steps} WHERE from_site <> to_site AND micros BETWEEN 1000000 AND 1800000000
