SELECT * FROM prediction_rows
