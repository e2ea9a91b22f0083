SELECT year(order_date) AS year,
       row_number() OVER (
           PARTITION BY year(order_date) ORDER BY sales DESC, order_date, order_id, profit DESC, quantity DESC
       )::INTEGER AS sales_rank,
       *
FROM ${high_value_orders}
QUALIFY sales_rank <= 100
