"""Reusable DataFrame operators: series ordering, ranking, packing, intervals."""
