SELECT
    run_date, model_name, split, count(*) AS n_rows, median(miss) AS median_miss,
    avg((miss <= 7)::INT) AS share_within_7, avg((miss <= 14)::INT) AS share_within_14
FROM (SELECT *, abs(days - predicted_days) AS miss FROM labelled_scores)
GROUP BY ALL
