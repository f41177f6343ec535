SELECT datahorapassagem AS seen_at, placaveiculo AS plate, faixa_id AS lane_id, local_id AS site_id,
       velocidademedida AS speed, velocidadeconsiderada AS considered_speed, classificacaoveiculo_id AS class_id
FROM passages JOIN lanes ON lanes.id = faixa_id
WHERE datahorapassagem IS NOT NULL AND local_id IS NOT NULL
