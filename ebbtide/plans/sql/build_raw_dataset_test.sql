SELECT * EXCLUDE (folder, is_churned) FROM $delivered_datasets WHERE folder = 'test'
