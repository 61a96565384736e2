"""Neural runs regressors: a NumPy network, data-parallel fitting and batch scoring."""
