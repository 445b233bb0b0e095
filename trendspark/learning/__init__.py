"""Small models that support the weekly review. Spark aggregates the training data; only coefficients are collected."""
