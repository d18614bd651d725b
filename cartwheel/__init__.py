"""cartwheel: Spark-native analytics for an online shop's event feed.

JSON shop events are decoded, validated and quarantined, then merged into
deduplicated events, products, transactions and a daily counter that are safe
to replay. Sales, activity, retention and audit reports run over those tables
as plain DataFrame plans, in batch or as Structured Streaming queries.
"""

__all__ = ["session", "schemas", "sources", "functions", "operators", "plans", "streaming"]
