SELECT * FROM bench
