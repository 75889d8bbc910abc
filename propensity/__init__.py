"""Prepare tabular data and predict binary outcomes with Apache Spark."""

from propensity.spec import FeatureSpec

__all__ = ["FeatureSpec"]
