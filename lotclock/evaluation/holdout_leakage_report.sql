SELECT
    run_date, model_name, count(*) AS n_test, count(*) FILTER (leaked) AS n_leaked,
    count(DISTINCT vehicle_id) FILTER (leaked) AS n_leaked_vehicles,
    sqrt(avg(error ** 2) FILTER (leaked)) AS rmse_leaked,
    sqrt(avg(error ** 2) FILTER (NOT leaked)) AS rmse_clean
FROM (
    SELECT *, (run_date, model_name, vehicle_id) IN (
        SELECT run_date, model_name, vehicle_id FROM score_log WHERE split = 'train'
    ) AS leaked
    FROM holdout_scores
)
GROUP BY ALL
