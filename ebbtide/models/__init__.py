"""MLlib models: the churn classifier, its tuning and explainability, and simpler supporting models."""
