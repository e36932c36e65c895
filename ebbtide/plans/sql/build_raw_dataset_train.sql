SELECT * EXCLUDE (folder) FROM $delivered_datasets WHERE folder = 'train'
