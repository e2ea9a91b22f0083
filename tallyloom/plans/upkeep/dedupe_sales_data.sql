SELECT *, count(*) AS copies
FROM sales_data
GROUP BY ALL
