SELECT * FROM stored_sales
