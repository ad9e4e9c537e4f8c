SELECT
    score_id, line_id, model_name, vehicle_id, predicted_days,
    sale.days AS actual_days, predicted_days - sale.days AS error_days
FROM active_forecasts JOIN history_records AS sale USING (vehicle_id)
WHERE vehicle_id <> '0' AND sale.days BETWEEN 1 AND 180 AND feed_date - run_date BETWEEN 1 AND 28
