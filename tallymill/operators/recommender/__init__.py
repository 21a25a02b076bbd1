"""Collaborative filtering.

The neighbour-based recommender runs ``ratings`` -> ``matrix`` -> ``pairs`` -> ``neighbors`` ->
``votes`` -> ``scoring``. The latent-factor one runs ``matrix`` -> ``factors`` -> ``retrieval``.
"""
