SELECT
    line_id, vehicle_id, dma_code, make_id, make_model_id, model_year, trim_id,
    texts[1] AS mileage, texts[2] AS price, texts[3] AS photo_count, texts[4] AS vdp_views,
    texts[5] AS total_vehicles, texts[6] AS days
FROM eligible_records
WHERE feed_name = 'history'
ORDER BY line_id
LIMIT 20
