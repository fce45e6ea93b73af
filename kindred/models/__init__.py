"""Learned models: latent factors, biases, segments, a ranker and item embeddings."""
