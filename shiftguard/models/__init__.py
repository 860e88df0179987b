"""Fitting, tuning, calibrating and saving classifiers."""
