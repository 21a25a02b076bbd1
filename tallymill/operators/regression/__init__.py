"""Linear regression: feature encoding, least squares and held-out evaluation."""
