SELECT
    model_name, vehicle_id, snapshot_date, dma_code, prediction, predicted_days,
    DATE '2017-06-12' + predicted_days AS predicted_date
FROM scored
WHERE source = 'active'
