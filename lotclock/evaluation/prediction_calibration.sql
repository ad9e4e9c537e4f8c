SELECT
    model_name, (10 * place // n + 1)::INT AS decile, count(*) AS n_rows,
    min(prediction) AS min_prediction, max(prediction) AS max_prediction,
    avg(prediction) AS mean_prediction, avg(days) AS mean_days,
    avg((days <= 30)::INT) AS share_sold_in_30
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY model_name ORDER BY prediction, score_id) - 1 AS place,
        count(*) OVER (PARTITION BY model_name) AS n
    FROM holdout_scores
)
GROUP BY ALL
