SELECT * FROM current_features
