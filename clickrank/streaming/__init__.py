"""Structured Streaming jobs: the same counts and rankings, emitted once per closed window."""
