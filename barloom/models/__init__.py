"""Business logic: DataFrame transformations that do not persist any tables."""
