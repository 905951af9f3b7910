SELECT DISTINCT *, strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m-%d') AS load_date FROM bronze_recipes
