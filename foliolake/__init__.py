"""foliolake: a Spark-native book-catalogue ETL.

Raw book snapshots (CSV), a SQL publisher lookup, stored web-shop crawls and
JSON-lines web snapshots become two curated tables with one shared 26-column
schema, plus the reports, change feeds, matchers and streams built on them.
Every stage is a DataFrame job; see README.md for the module map.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
