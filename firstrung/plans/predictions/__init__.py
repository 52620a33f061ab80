"""Imputation and forecasting models for postings. Each also returns holdout rows."""
