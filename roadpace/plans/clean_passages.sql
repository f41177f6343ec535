SELECT DISTINCT * FROM ${complete_passages} WHERE data_hora::TIME <= TIME '23:59:59'
