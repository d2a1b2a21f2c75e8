"""Build, maintain and analyse a star schema of music listening with PySpark."""

__version__ = "0.1.0"
