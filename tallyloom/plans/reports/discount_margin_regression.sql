SELECT sub_category,
       count(*) AS line_count,
       CASE WHEN count(DISTINCT discount) = 1 THEN NULL
            WHEN count(DISTINCT margin) = 1 THEN 0
            ELSE covar_pop(margin, discount) / var_pop(discount)
       END AS slope,
       avg(margin) - slope * avg(discount) AS intercept,
       CASE WHEN count(DISTINCT discount) > 1 AND count(DISTINCT margin) > 1 THEN corr(margin, discount) ** 2 END
           AS r_squared,
       CASE WHEN slope < -1e-9 THEN -intercept / slope END AS break_even_discount
FROM (SELECT sub_category, discount, profit / sales AS margin FROM order_lines WHERE sales > 0)
WHERE sub_category IS NOT NULL AND discount IS NOT NULL AND margin IS NOT NULL
GROUP BY sub_category
