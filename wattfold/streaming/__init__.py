"""Streaming jobs that incrementally update tables as meter readings arrive."""
