"""MLlib classifiers for predicting next-bar gains, with walk-forward evaluation."""
