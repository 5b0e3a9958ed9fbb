SELECT cn8, row_no, country, value_text, quantity_text, import_value, import_quantity FROM stat_rows_repaired
