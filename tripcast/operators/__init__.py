"""DataFrame operators for trip preparation, ranking, blending and evaluation."""
