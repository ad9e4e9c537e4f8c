-- DuckDB relations shared by the cross-checks: the records of each feed, the eligible listings
-- and the saved models' predictions for them. Written for plainness, not for speed.
WITH RECURSIVE
feed_lines AS (
    SELECT 'history' AS feed_name, 15 AS width, *, arg_min(line, line_id) OVER () AS header
    FROM history_feed
    UNION ALL
    SELECT 'daily', 28, *, arg_min(line, line_id) OVER ()
    FROM daily_feed
),
split_lines AS (
    SELECT
        *,
        [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN split(line, ',')] AS f,
        CASE
            WHEN line = header THEN 'header'
            WHEN len(f) < width THEN 'short'
            WHEN f[1] = '' THEN 'no_id'
            ELSE 'record'
        END AS verdict
    FROM feed_lines
),
text_records AS (
    SELECT
        feed_name, line_id, feed_date, landed_at, line, f[1] AS vehicle_id, f[3] AS dma_code,
        f[12] AS make_id, f[13] AS make_model_id, f[14] AS model_year, f[15] AS trim_id,
        [f[4], f[5], f[6], f[8], f[9], f[7]] AS texts
    FROM split_lines
    WHERE feed_name = 'history' AND verdict = 'record'
    UNION ALL
    SELECT
        feed_name, line_id, feed_date, landed_at, line, f[1], f[8], f[9], f[10], f[11], f[12],
        [f[23], f[22], f[21], NULL, f[24], f[28]]
    FROM split_lines
    WHERE feed_name = 'daily' AND verdict = 'record'
),
records AS (
    SELECT
        *, numbers[1] AS mileage, numbers[2] AS price, numbers[3] AS photo_count,
        numbers[4] AS vdp_views, numbers[5] AS total_vehicles, numbers[6] AS days,
        (epoch_us(landed_at) // 86400000000 - (feed_date - DATE '1970-01-01'))::INT AS days_late
    FROM (
        SELECT *, [
            CASE
                WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(x AS DOUBLE))
                THEN TRY_CAST(x AS DOUBLE)
            END FOR x IN texts
        ] AS numbers
        FROM text_records
    )
),
history_records AS (SELECT * FROM records WHERE feed_name = 'history'),
daily_records AS (SELECT * FROM records WHERE feed_name = 'daily'),
makes AS (SELECT code FROM allowed_codes WHERE field = 'make_id'),
years AS (SELECT code FROM allowed_codes WHERE field = 'model_year'),
eligible_records AS (
    SELECT * REPLACE (
        coalesce(mileage, 0) AS mileage, coalesce(price, 0) AS price,
        coalesce(photo_count, 0) AS photo_count, coalesce(vdp_views, 0) AS vdp_views
    )
    FROM records
    WHERE days BETWEEN 1 AND 180 AND make_id IN (FROM makes)
),
daily_listings AS (SELECT * FROM eligible_records WHERE feed_name = 'daily'),
sales AS (
    SELECT
        *,
        (('0x' || md5('42:' || vehicle_id)[:8])::BIGINT % 100)::INT AS bucket_no,
        if(bucket_no < 70, 'train', 'test') AS side
    FROM eligible_records
    WHERE feed_name = 'history' AND model_year IN (FROM years)
),
train_sales AS (SELECT * FROM sales WHERE side = 'train'),
eligible_active AS (
    SELECT * REPLACE (coalesce(vdp_views, 0) AS vdp_views), vdp_views IS NOT NULL AS complete
    FROM active_listings
    WHERE make_id IN (FROM makes) AND model_year IN (FROM years)
        AND vehicle_id || dma_code || make_model_id || trim_id IS NOT NULL
        AND mileage::DOUBLE + price + photo_count + total_vehicles IS NOT NULL
),
vocabularies AS (
    SELECT
        category_name, category_value, count(*) AS n_records,
        (row_number() OVER (
            PARTITION BY category_name ORDER BY count(*) DESC, category_value
        ) - 1)::INT AS value_index
    FROM train_sales
    UNPIVOT (category_value FOR category_name IN (
        dma_code, make_id, make_model_id, model_year, trim_id
    ))
    WHERE category_value <> ''
    GROUP BY category_name, category_value
),
vector_slots AS (
    SELECT name, value, (row_number() OVER (ORDER BY block_no, value_index) - 1)::INT AS slot
    FROM unnest([
        'dma_code', 'make_id', 'make_model_id', 'model_year', 'trim_id',
        'mileage', 'price', 'photo_count', 'vdp_views'
    ]) WITH ORDINALITY AS blocks (name, block_no)
    LEFT JOIN (
        SELECT category_name AS name, category_value AS value, value_index
        FROM vocabularies
        QUALIFY value_index < max(value_index) OVER (PARTITION BY category_name)
    ) USING (name)
    WHERE value IS NOT NULL OR block_no > 5
),
vector_entries AS (
    SELECT feed_name, line_id, slot, 1::DOUBLE AS amount
    FROM eligible_records
    UNPIVOT (value FOR name IN (dma_code, make_id, make_model_id, model_year, trim_id))
    JOIN vector_slots USING (name, value)
    UNION ALL
    SELECT feed_name, line_id, slot, amount
    FROM eligible_records
    UNPIVOT (amount FOR name IN (mileage, price, photo_count, vdp_views))
    JOIN vector_slots USING (name)
    WHERE amount <> 0
),
vectors AS (
    SELECT
        feed_name, line_id,
        list(slot ORDER BY slot) AS slots, list(amount ORDER BY slot) AS slot_values
    FROM vector_entries
    GROUP BY feed_name, line_id
),
listings_to_score AS (
    SELECT *, {
        'categories': [dma_code, make_id, make_model_id, model_year, trim_id],
        'measures': [mileage, price, photo_count, vdp_views]::DOUBLE[]
    } AS features
    FROM (
        SELECT 'sales' AS source, * FROM sales
        UNION ALL BY NAME SELECT 'daily' AS source, * FROM daily_listings
        UNION ALL BY NAME SELECT 'active' AS source, * FROM eligible_active
    )
),
walks AS (
    SELECT features, saved_trees.*
    FROM (SELECT DISTINCT features FROM listings_to_score)
    JOIN saved_trees ON node_no = 1
    UNION ALL
    SELECT here.features, there.*
    FROM walks AS here
    JOIN saved_trees AS there
        ON there.model_name = here.model_name
        AND there.tree_no = here.tree_no
        AND there.node_no = 2 * here.node_no + if(
            here.features.categories[list_position(
                ['dma_code', 'make_id', 'make_model_id', 'model_year', 'trim_id'], here.feature
            )] = here.category
            OR here.features.measures[list_position(
                ['mileage', 'price', 'photo_count', 'vdp_views'], here.feature
            )] <= here.threshold,
            0, 1
        )
    WHERE here.feature IS NOT NULL
),
predictions AS (
    SELECT features, model_name, sum(term ORDER BY tree_no) AS prediction
    FROM (
        SELECT features, model_name, tree_no, arg_max(tree_weight * node_value, node_no) AS term
        FROM walks
        GROUP BY ALL
    )
    GROUP BY ALL
),
scored AS (
    SELECT *, trunc(prediction)::INT AS predicted_days
    FROM listings_to_score JOIN predictions USING (features)
),
usable_scores AS (
    SELECT *, trunc(prediction)::INT AS predicted_days, run_date + predicted_days AS predicted_date
    FROM score_log
    WHERE prediction BETWEEN -10000 AND 10000
),
active_forecasts AS (SELECT * FROM usable_scores WHERE split = 'active'),
labelled_scores AS (
    SELECT *, prediction - days AS error FROM usable_scores WHERE days BETWEEN 1 AND 180
),
holdout_scores AS (SELECT * FROM labelled_scores WHERE split = 'test')
