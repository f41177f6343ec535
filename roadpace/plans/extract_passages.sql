SELECT datahorapassagem::DATE AS passage_day, *
FROM ${passages_with_dimensions}
WHERE datahorapassagem::TIME <= TIME '23:59:59' AND trim(placaveiculo, ' ') <> ''
