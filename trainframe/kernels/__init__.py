"""NumPy arithmetic that tasks apply to one Arrow batch or one shard of examples at a time."""
