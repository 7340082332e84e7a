"""Tables maintained incrementally from streaming deliveries.

Corrections can arrive arbitrarily late, so no watermark could safely evict streaming state. State
is instead stored in date-partitioned Parquet tables, where each micro-batch only accesses the
partitions it affects. Every batch handler is idempotent and order-independent, which turns the
at-least-once calls of ``foreachBatch`` into exactly-once results.
"""
