SELECT * FROM candidates
