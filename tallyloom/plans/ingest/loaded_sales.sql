-- The rows that one load of the uploaded lines appends.
SELECT row_id, order_id, order_date, ship_date, sales, quantity, profit, profit_margin
FROM ${checked_lines}
WHERE reason IS NULL
