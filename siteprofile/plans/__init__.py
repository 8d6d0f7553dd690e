"""Multi-step jobs that write: table creation, loading, exports and upserts."""
