"""Feature selection and binary classification for large, imbalanced tables on Apache Spark."""

__version__ = "0.1.0"
