WITH ids AS (SELECT id, count(*) AS copies, lag(id) OVER (ORDER BY id) AS below FROM loaded_speeds GROUP BY id)
SELECT 'missing' AS kind, below + 1 AS first_id, id - 1 AS last_id, 0::BIGINT AS row_count FROM ids WHERE below + 1 < id
UNION ALL
SELECT 'repeated', min(id), max(id), sum(copies)::BIGINT
FROM (SELECT *, id::HUGEINT - row_number() OVER (ORDER BY id) AS run FROM ids WHERE copies > 1)
GROUP BY run
