"""Runnable jobs: each reads the raw exports from a folder and returns a result."""
