"""Statistical models and similarity search over group days. All work that scales with data size runs in Spark."""
