"""Forecasting models, feature engineering and hyperparameter tuning."""
