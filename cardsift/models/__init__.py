"""Fitting, comparing, saving and applying fraud classifiers with Spark ML."""
