"""Model training and scoring that keeps rows on the executors."""
