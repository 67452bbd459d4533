"""Content and community engagement analytics for a video and social app, built on Spark."""

__version__ = "0.1.0"
