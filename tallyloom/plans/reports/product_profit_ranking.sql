WITH lines AS (
    SELECT *, year(order_date) AS year,
           count(product_name) OVER (PARTITION BY year(order_date), category, product_id, product_name) AS name_uses
    FROM order_lines
    WHERE order_date IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL
), products AS (
    SELECT year, category, product_id,
           first(product_name ORDER BY name_uses DESC, product_name) AS product_name,
           round(sum(coalesce(sales, 0)), 2) AS total_sales,
           round(sum(coalesce(profit, 0)), 2) AS total_profit,
           if(total_profit > 0, 'Profitable', 'Loss') AS profit_status
    FROM lines
    GROUP BY year, category, product_id
)
SELECT year, category, profit_status,
       row_number() OVER (
           PARTITION BY year, category, profit_status ORDER BY abs(total_profit) DESC, product_id
       )::INTEGER AS profit_rank,
       product_id, product_name, total_sales, total_profit
FROM products
QUALIFY profit_rank <= 10
