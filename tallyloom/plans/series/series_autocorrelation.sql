WITH series AS (
    SELECT product_id, count(*) AS months, avg(quantity) AS mean, list(quantity ORDER BY month_start) AS y
    FROM ${product_series}
    GROUP BY product_id
), lagged AS (
    SELECT *,
           list_sum([(y[t] - mean) * (y[t + gap] - mean) FOR t IN generate_series(1, months - gap)])
               / nullif(list_sum([(value - mean) ** 2 FOR value IN y]), 0) AS ratio
    FROM (SELECT *, unnest(range(1, least(months, 13))) AS gap FROM series)
)
SELECT product_id, gap::INTEGER AS lag_months, months::INTEGER AS series_months,
       if(abs(ratio) < 1e-9, 0, ratio) AS autocorrelation
FROM lagged
