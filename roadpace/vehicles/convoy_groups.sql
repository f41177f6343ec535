WITH RECURSIVE pairs AS MATERIALIZED ${convoy_pairs},
partner(plate, other) AS (SELECT plate_a, plate_b FROM pairs UNION ALL SELECT plate_b, plate_a FROM pairs),
reach(plate, other) AS (
    SELECT plate, plate FROM partner
    UNION SELECT reach.plate, partner.other FROM reach JOIN partner ON partner.plate = reach.other
)
SELECT plate, min(other) AS group_plate, count(*) AS group_size,
       (SELECT count(*) FROM partner WHERE partner.plate = reach.plate) AS partners
FROM reach
GROUP BY plate
