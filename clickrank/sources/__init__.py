"""Readers and writers: line tables, text files, topics, console and table sinks."""
