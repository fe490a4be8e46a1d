"""Table maintenance jobs: merge, compaction and repair."""
