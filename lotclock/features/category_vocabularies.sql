SELECT category_name, category_value, n_records, value_index FROM vocabularies
