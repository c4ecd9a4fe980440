SELECT count(*) AS eligible_rows, 50 AS minimum_rows, count(*) >= 50 AS ready FROM training_set
