"""Models for delay attribution, clustering and prediction."""
