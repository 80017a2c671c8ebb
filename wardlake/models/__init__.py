"""Regression, prediction and peer group clustering models for facilities."""
