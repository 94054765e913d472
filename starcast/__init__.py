"""Spark feature pipelines and star-rating models for business listings and customer tips."""

__version__ = "0.1.0"
