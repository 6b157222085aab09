"""NumPy helpers that tasks apply to one Arrow batch at a time."""
