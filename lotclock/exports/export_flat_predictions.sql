SELECT
    run_date, model_name, vehicle_id, predicted_days AS pred_days, predicted_date,
    to_json({
        'vehicle_id': vehicle_id,
        'current_date': run_date,
        'pred_days': predicted_days,
        'predicted_date': predicted_date
    })::VARCHAR AS json_line
FROM active_forecasts
