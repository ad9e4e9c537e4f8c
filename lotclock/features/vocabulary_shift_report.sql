WITH refitted AS (
    SELECT
        category_name, category_value, count(*) AS n,
        (row_number() OVER (
            PARTITION BY category_name ORDER BY count(*) DESC, category_value
        ) - 1)::INT AS active_index
    FROM eligible_active
    UNPIVOT (category_value FOR category_name IN (
        dma_code, make_id, make_model_id, model_year, trim_id
    ))
    WHERE category_value <> ''
    GROUP BY category_name, category_value
)
SELECT
    category_name, category_value,
    coalesce(n_records, 0) AS n_train, coalesce(n, 0) AS n_active,
    value_index AS train_index, active_index,
    CASE
        WHEN value_index IS NULL THEN 'unseen'
        WHEN active_index IS NULL THEN 'absent'
        WHEN value_index = active_index THEN 'same'
        ELSE 'moved'
    END AS status
FROM vocabularies FULL JOIN refitted USING (category_name, category_value)
