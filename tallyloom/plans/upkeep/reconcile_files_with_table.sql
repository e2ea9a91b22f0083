WITH sides AS MATERIALIZED (
    SELECT side, row_id, count(*) AS row_count, sum(sales) AS sales_sum,
           list_sort(list(DISTINCT struct_pack(order_id, order_date, ship_date, sales, quantity, profit))) AS versions
    FROM (SELECT 'files' AS side, * FROM ${loaded_sales} UNION ALL SELECT 'table', * FROM sales_data)
    GROUP BY side, row_id
)
SELECT row_id,
       coalesce(files.row_count, 0) AS file_rows,
       coalesce(stored.row_count, 0) AS table_rows,
       CASE WHEN table_rows = 0 THEN 'only_files'
            WHEN file_rows = 0 THEN 'only_table'
            WHEN files.versions IS NOT DISTINCT FROM stored.versions THEN 'same'
            ELSE 'different'
       END AS status,
       round(coalesce(files.sales_sum, 0) - coalesce(stored.sales_sum, 0), 2) AS sales_difference
FROM (SELECT * FROM sides WHERE side = 'files') AS files
FULL JOIN (SELECT * FROM sides WHERE side = 'table') AS stored USING (row_id)
