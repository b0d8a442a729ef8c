"""Court-record curation, a governance warehouse and catalog analytics as Spark jobs."""

__version__ = "0.1.0"
