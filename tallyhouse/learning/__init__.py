"""Prediction and segmentation models trained on historical warehouse data."""
