-- The predictions for the feature stream, without their time of scoring.
SELECT * EXCLUDE (scored_at, msg_time) FROM @prediction_record
