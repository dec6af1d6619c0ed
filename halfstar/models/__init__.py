"""Rating prediction models, model evaluation and recommendations."""
