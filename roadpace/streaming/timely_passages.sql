SELECT * FROM passages WHERE (datahorarecebimento > datahorapassagem + INTERVAL 72 HOUR) IS NOT TRUE
