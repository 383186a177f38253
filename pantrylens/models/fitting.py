"""Shared settings for iterative model training."""

# Spark ML requires an iteration limit. This one is high enough that only the convergence tolerance
# stops training.
UNBOUNDED_MAX_ITER = 2**31 - 1
