"""Training, scoring and evaluation of next-day price models."""
