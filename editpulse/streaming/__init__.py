"""Streaming jobs: late-row routing, windowed results, archives and merges."""
