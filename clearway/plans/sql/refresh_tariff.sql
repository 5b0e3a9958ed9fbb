SELECT * FROM refreshed
