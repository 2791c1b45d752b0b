"""Long-running Structured Streaming subscribers that resume from their checkpoints."""
