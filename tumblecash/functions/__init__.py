"""Functions of the withdrawal window library."""
