SELECT data_hora::DATE AS load_day, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after
FROM (SELECT data_hora, false AS added FROM load_history
      UNION ALL SELECT data_hora, true FROM (SELECT data_hora FROM loaded_speeds EXCEPT ALL FROM load_history))
WHERE data_hora IS NOT NULL
GROUP BY ALL
