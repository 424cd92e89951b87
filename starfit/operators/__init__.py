"""DataFrame-in, DataFrame-out transformations that are independent of the storage layer."""
