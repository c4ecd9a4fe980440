SELECT * FROM training_set
