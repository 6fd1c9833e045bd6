"""Profile, clean, enrich, segment and migrate very large contact lists with PySpark."""

__version__ = "0.1.0"
