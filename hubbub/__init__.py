"""Hubbub: reach and controversy metrics for reactions to social media posts, built on Apache Spark."""

__version__ = "0.1.0"
