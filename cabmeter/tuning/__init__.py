"""Hyper-parameter search: the search space, trial evaluation on the tuning
sample, trial-history reports and density-ratio proposals."""
