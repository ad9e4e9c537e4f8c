WITH moves AS (
    SELECT
        *,
        lead(node_no) OVER (PARTITION BY features, model_name, tree_no ORDER BY node_no) AS next_no
    FROM walks
),
ends AS (
    SELECT
        features, model_name, tree_no, max(node_no) AS node_no,
        coalesce(string_agg(feature || coalesce(
            [' = ', ' != '][next_no % 2 + 1] || '''' || replace(category, '''', '''''') || '''',
            [' <= ', ' > '][next_no % 2 + 1] || threshold
        ), ' and ' ORDER BY moves.node_no), '') AS rule,
        arg_max(tree_weight * node_value, moves.node_no) AS adds_days
    FROM moves
    GROUP BY features, model_name, tree_no
)
SELECT
    model_name, tree_no, node_no, rule, adds_days,
    count(*) AS n_sales, avg(days) AS mean_days, avg(prediction - days) AS bias
FROM scored JOIN ends USING (features, model_name)
WHERE side = 'test'
GROUP BY ALL
