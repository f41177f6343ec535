WITH measured AS ${measured_days}
SELECT * EXCLUDE (batch_start) FROM ${speed_rows}
