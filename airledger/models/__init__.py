"""Models fitted on the cluster. Only their coefficients are collected, and scoring is a column expression."""
