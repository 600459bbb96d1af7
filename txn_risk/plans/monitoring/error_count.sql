SELECT count(*) AS prediction_errors FROM scoring_errors
