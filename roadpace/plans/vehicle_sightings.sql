SELECT * FROM ${sightings} WHERE plate <> '0000000'
