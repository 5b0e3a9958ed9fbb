SELECT * FROM detail
