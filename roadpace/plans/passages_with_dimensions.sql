SELECT p.datahorapassagem, p.placaveiculo, p.velocidademedida, p.velocidadeconsiderada, s.latitude, s.longitude,
       d.numeroserie, l.bairro, r.nome AS regiao, c.codigo AS cod_veiculo, c.descricao AS desc_veiculo
FROM passages p
LEFT JOIN devices d ON d.id = p.equipamento_id
LEFT JOIN lanes l ON l.id = p.faixa_id
LEFT JOIN sites s ON s.id = l.local_id
LEFT JOIN city_regions r ON r.id = s.regiao_id
LEFT JOIN vehicle_classes c ON c.id = p.classificacaoveiculo_id
