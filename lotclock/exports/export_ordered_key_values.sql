SELECT
    run_date, model_name,
    row_number() OVER (PARTITION BY run_date, model_name ORDER BY encode(vehicle_id)) AS line_no,
    '"veh::' || vehicle_id || '"' AS doc_key,
    to_json({
        'prediction': list({
            'vehicle_id': vehicle_id,
            'predicted_days': predicted_days::VARCHAR,
            'predicted_date': predicted_date::VARCHAR
        } ORDER BY predicted_days)
    })::VARCHAR AS doc_json
FROM active_forecasts
WHERE NOT regexp_matches(vehicle_id, '[\t\n\r]')
GROUP BY run_date, model_name, vehicle_id
