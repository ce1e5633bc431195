"""Long-running Structured Streaming jobs built from the shared operators."""
