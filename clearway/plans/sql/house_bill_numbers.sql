SELECT * FROM house_numbers
