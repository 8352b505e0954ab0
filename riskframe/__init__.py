"""Credit-risk features, default models and model validation on Apache Spark."""

__version__ = "0.1.0"
