"""Build ranked, weighted buy lists from daily prices and news with Apache Spark."""

__version__ = "0.1.0"
