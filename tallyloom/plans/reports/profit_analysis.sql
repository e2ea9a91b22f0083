SELECT * EXCLUDE (row_id, ship_date, quantity), if(profit > 0, 'Profitable', 'Loss') AS profit_status
FROM sales_data
