SELECT * FROM house_tot
