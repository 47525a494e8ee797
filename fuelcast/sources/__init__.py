"""Storage I/O: inputs, stored tables, the topic and scratch space."""
