SELECT order_id, order_date, sales, profit, quantity
FROM sales_data
WHERE sales > 200
