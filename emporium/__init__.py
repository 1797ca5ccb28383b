"""emporium: a Spark-native warehouse for a marketplace's exports.

The library stages raw CSV exports as text, builds a star schema (calendar,
customer, product and seller dimensions with item and payment facts), checks
keys, grain and totals against the source, loads hourly weather snapshots,
and answers sales and delivery questions.  Everything is expressed with the
DataFrame, SQL and Structured Streaming APIs so Catalyst plans the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
