SELECT
    model_name, segment_kind, coalesce(segment, '') AS segment_value, count(*) AS n_rows,
    avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
    avg(abs(error)) / nullif(any_value(model_mae), 0) AS mae_ratio
FROM (SELECT *, avg(abs(error)) OVER (PARTITION BY model_name) AS model_mae FROM holdout_scores)
UNPIVOT INCLUDE NULLS (segment FOR segment_kind IN (dma_code, make_id))
GROUP BY ALL
