"""Structured Streaming jobs. All of them retain late-arriving rows and resume from their checkpoints."""
