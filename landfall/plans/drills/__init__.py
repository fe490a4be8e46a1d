"""Fault injection drills that test ingestion under crashes, consumer rebalances and concurrent writes."""
