"""Streaming of the withdrawal window library."""
