SELECT row_id, order_id, order_date, ship_date, sales, quantity, profit, profit_margin
FROM ${clean_records_all_fields}
