"""Table transformations shared by batch and streaming jobs."""
