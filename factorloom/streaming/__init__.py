"""Structured Streaming jobs that incrementally update tables as files arrive.

Feed pages can arrive weeks late and must not be dropped, so no job sets a watermark. To keep state
from growing with the feed, bar history is stored in partitioned tables, and each micro-batch
touches only the monthly partitions with new data. Spark's state store holds just one entry per
result row.
"""
