"""Sources of the withdrawal window library."""
