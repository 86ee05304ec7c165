"""lakemart: a Spark-native batch analytics engine for marketplace order data.

Raw exports land as snapshots (Bronze), are cleaned (Silver), pass a quality
gate, and are modelled into a star schema (Gold) that answers the dashboard
KPIs and a set of operational and marketing reports.
"""

__version__ = "0.1.0"
