"""Table operators: marks, slices, batches, merges, sinks, audit, comparisons."""
