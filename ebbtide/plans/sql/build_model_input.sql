SELECT mode, user_id, is_churned, feature_no, feature, amount AS feature_value
FROM $cleaned_values JOIN $model_features USING (feature)
WHERE mode = statistics_of
