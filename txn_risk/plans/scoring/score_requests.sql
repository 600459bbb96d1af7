WITH bodies AS (SELECT request_id, body AS payload FROM scoring_requests),
decoded AS MATERIALIZED @decoded_payloads(bodies),
checked AS @checked_payments(decoded),
usable AS (SELECT *, 'candidate' AS model_alias FROM checked WHERE errors = '')
SELECT request_id, if(c.is_malformed, 'malformed', c.errors) AS errors, fraud_score,
  flagged AS is_fraud, decision_threshold, model_name, model_alias
FROM checked c LEFT JOIN @model_scores(usable) USING (request_id)
