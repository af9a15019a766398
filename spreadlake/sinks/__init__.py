"""Append-only writers that never delete or overwrite data and are safe to retry."""
