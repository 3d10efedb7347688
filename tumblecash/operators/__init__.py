"""Operators of the withdrawal window library."""
