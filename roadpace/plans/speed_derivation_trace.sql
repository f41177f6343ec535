SELECT * EXCLUDE (batch_start),
       CASE WHEN reason IS NULL THEN round_even(metres::DOUBLE / tempo * 3.6::DOUBLE * 1000, 0) / 1000 END
           AS velocidade_media
FROM ${measured_days}
