"""Streaming jobs that incrementally update results from export files and change messages."""
