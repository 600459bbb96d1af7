SELECT model_name AS run_name, * EXCLUDE (model_name) FROM @compare_registered_models
