"""Plans of the withdrawal window library."""
