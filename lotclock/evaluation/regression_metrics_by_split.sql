SELECT
    run_date, model_name, split, count(*) AS n_rows, avg(error ** 2) AS mse,
    sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae,
    if(min(days) < max(days), 1 - avg(error ** 2) / var_pop(days), NULL) AS r2
FROM labelled_scores
GROUP BY ALL
