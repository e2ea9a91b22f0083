WITH winners AS MATERIALIZED (
    SELECT row_id, order_id, order_date, ship_date, sales, quantity, profit, profit_margin
    FROM ${checked_lines}
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY uploaded_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT *, if(row_id IN (SELECT row_id FROM sales_data), 'updated', 'inserted') AS merge_action FROM winners
UNION ALL
SELECT *, 'kept' FROM sales_data ANTI JOIN winners USING (row_id)
