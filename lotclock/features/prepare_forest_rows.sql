SELECT
    'history' AS source_name, vehicle_id, dma_code, make_id, make_model_id, model_year, trim_id,
    mileage, price, photo_count, vdp_views, days
FROM sales
WHERE list_count(numbers[1:4]) = 4
UNION ALL
SELECT
    'active', vehicle_id, dma_code, make_id, make_model_id, model_year, trim_id,
    mileage, price, photo_count, vdp_views, NULL
FROM eligible_active
WHERE complete
