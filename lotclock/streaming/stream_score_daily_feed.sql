SELECT
    vehicle_id, line_id, feed_date, predicted_days AS pred_days,
    feed_date + predicted_days AS predicted_date
FROM scored
WHERE source = 'daily' AND model_name = 'gbt'
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY feed_date DESC, line_id DESC) = 1
