SELECT DISTINCT ON (feed_date, line)
    feed_date, vehicle_id, side, dma_code, make_id, make_model_id, model_year, trim_id,
    mileage, price, photo_count, vdp_views, days
FROM sales
