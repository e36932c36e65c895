SELECT row_no, user_id, is_churned, feature, amount
FROM $cleaned_values
WHERE mode = 'train' AND statistics_of = 'train'
