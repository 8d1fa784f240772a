"""NumPy and Arrow steps that run inside tasks, on a bounded amount of text at a time."""
