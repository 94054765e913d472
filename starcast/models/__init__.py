"""Trainable models. Each model can be fitted, applied, saved and loaded."""
