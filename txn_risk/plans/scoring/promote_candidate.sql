WITH rivals AS MATERIALIZED (
  SELECT model_alias, average_precision, f1 FROM @compare_registered_models
  WHERE model_alias IN ('candidate', 'production')
), decision AS (
  SELECT c.average_precision > p.average_precision AND c.f1 >= p.f1 AS promoted
  FROM rivals c, rivals p WHERE c.model_alias = 'candidate' AND p.model_alias = 'production'
)
SELECT model_version, model_name, model_alias AS alias_before,
  CASE WHEN promoted AND model_alias = 'candidate' THEN 'production'
       WHEN promoted AND model_alias = 'production' THEN NULL
       ELSE model_alias END AS alias_after,
  average_precision, f1
FROM model_registry LEFT JOIN rivals USING (model_alias), decision
