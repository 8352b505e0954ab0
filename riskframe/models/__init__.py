"""Training, stacking, tuning, explaining and saving default-risk models."""
