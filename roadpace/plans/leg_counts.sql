SELECT from_site, to_site, count(*) AS legs FROM ${legs} WHERE plate <> '0000000' GROUP BY ALL
