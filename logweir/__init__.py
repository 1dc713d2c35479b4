"""Consume, deliver and audit message-log topics with Spark."""

__version__ = "0.1.0"
