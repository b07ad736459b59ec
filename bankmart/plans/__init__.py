"""Business rules implemented as DataFrame transformations. Plans never modify stored tables."""
