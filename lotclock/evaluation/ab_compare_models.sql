WITH errors AS (
    SELECT run_date, model_name, vehicle_id, avg(abs(error)) AS error
    FROM holdout_scores
    GROUP BY ALL
)
SELECT
    run_date, count(*) AS n_pairs, avg(a.error) AS champion_mae, avg(b.error) AS challenger_mae,
    avg(a.error - b.error) AS mean_gain,
    stddev_samp(a.error - b.error) / sqrt(count(*)) AS gain_std_error,
    count(*) FILTER (a.error - b.error > 0.000001) AS n_challenger_better
FROM errors AS a JOIN errors AS b USING (run_date, vehicle_id)
WHERE a.model_name = 'champion' AND b.model_name = 'challenger'
GROUP BY ALL
