SELECT
    line_id, vehicle_id, dma_code, make_id, make_model_id, model_year, trim_id,
    mileage, price, photo_count, vdp_views, days, DATE '2017-06-12' AS run_date
FROM eligible_records
WHERE feed_name = 'history'
