"""Historical queries: dataset snapshots and debt changes between captures."""
