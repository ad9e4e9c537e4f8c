SELECT
    line_id, vehicle_id, feed_date AS run_date, predicted_days AS pred_days,
    feed_date + predicted_days AS predicted_date
FROM scored
WHERE source = 'daily' AND model_name = 'gbt'
