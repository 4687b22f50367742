"""Training, fine-tuning, inference and evaluation for the close-price forecasting models."""
