"""Change data capture and slowly changing dimensions on Apache Spark.

Keep a current table (SCD Type 1) in line with full snapshots of a keyed
source, derive a row-level change feed, maintain a full history with
validity intervals (SCD Type 2), and query it: point-in-time reads, temporal
joins, audit trails and incrementally maintained aggregates.
"""

from tidemark.spec import TableSpec

__all__ = ["TableSpec"]
