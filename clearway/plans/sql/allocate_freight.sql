SELECT * FROM freight
