"""Structured Streaming jobs. All resume from checkpoints and none drops late data."""
