"""ML models, baselines and evaluation metrics. Fitted models are plain MLlib pipelines."""
