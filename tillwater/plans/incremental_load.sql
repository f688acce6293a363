SELECT * FROM next_load
