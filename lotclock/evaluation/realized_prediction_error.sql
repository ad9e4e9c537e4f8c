WITH outcomes AS (
    SELECT run_date, model_name, predicted_days - sale.days AS error
    FROM active_forecasts AS score
    LEFT JOIN history_records AS sale
        ON sale.vehicle_id = score.vehicle_id AND sale.vehicle_id <> '0'
        AND sale.days BETWEEN 1 AND 180 AND feed_date > run_date
    QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY feed_date, line_id) = 1
)
SELECT
    run_date, model_name, count(*) AS n_scores, count(error) AS n_matched,
    avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM outcomes
GROUP BY ALL
