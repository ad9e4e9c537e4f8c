SELECT
    category_name, category_value, count(*) AS n_records,
    min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
FROM daily_listings
UNPIVOT (category_value FOR category_name IN (
    dma_code, make_id, make_model_id, model_year, trim_id
))
ANTI JOIN vocabularies USING (category_name, category_value)
WHERE category_value <> ''
GROUP BY ALL
