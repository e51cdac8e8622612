"""Training and inference for the forecasting models."""
