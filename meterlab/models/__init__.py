"""Fitting, tuning, storing and applying the regression models, one per meter type."""
