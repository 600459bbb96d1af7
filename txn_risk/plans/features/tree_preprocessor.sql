WITH payments AS @labelled_history,
switched_on AS (SELECT trans_num, unnest([category_slot, gender_slot]) AS slot FROM @one_hot)
SELECT trans_num, slot, x AS "value" FROM @numeric_feature_values(payments)
UNION ALL
SELECT trans_num, slot, 1 FROM switched_on WHERE slot IS NOT NULL
