SELECT * FROM sales_data
