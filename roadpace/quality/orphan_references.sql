WITH p AS (SELECT *, datahorapassagem AS seen_at FROM passages),
on_lane AS (SELECT seen_at, local_id FROM p JOIN lanes ON id = faixa_id),
on_site AS (SELECT seen_at, regiao_id FROM on_lane JOIN sites ON id = local_id),
broken(link_name, missing_id, seen_at) AS (
    SELECT 'device', equipamento_id, seen_at FROM p ANTI JOIN devices ON id = equipamento_id
    UNION ALL SELECT 'lane', faixa_id, seen_at FROM p ANTI JOIN lanes ON id = faixa_id
    UNION ALL SELECT 'class', classificacaoveiculo_id, seen_at
              FROM p ANTI JOIN vehicle_classes ON id = classificacaoveiculo_id
    UNION ALL SELECT 'site', local_id, seen_at FROM on_lane ANTI JOIN sites ON id = local_id
    UNION ALL SELECT 'region', regiao_id, seen_at FROM on_site ANTI JOIN city_regions ON id = regiao_id
)
SELECT link_name, missing_id, count(*) AS passage_rows, min(seen_at) AS first_time, max(seen_at) AS last_time
FROM broken
GROUP BY ALL
