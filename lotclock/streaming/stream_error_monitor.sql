SELECT
    model_name, period_start, count(*) AS n_records,
    avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM (
    SELECT
        model_name, prediction - days AS error,
        feed_date - unnest(range(28))::INT AS period_start
    FROM scored
    WHERE source = 'sales'
)
WHERE isodow(period_start) = 1
GROUP BY ALL
