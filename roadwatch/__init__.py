"""roadwatch: Spark jobs for road-traffic alert feeds and the lookups made against them.

The package turns captured feed responses and seed files into an alert table,
resolves lookup requests against a cache snapshot and the stored collection,
and derives hit, miss and latency statistics from request logs, in batch and as
Structured Streaming jobs.  Every operator takes and returns DataFrames.
"""

__all__ = ["session", "schemas"]
