"""Statistical models: identity resolution, Markov attribution, sketches, interval estimates and ML models."""
