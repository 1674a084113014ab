"""Statistical models. Spark aggregates the readings; NumPy only solves small, fixed-size matrix problems."""
