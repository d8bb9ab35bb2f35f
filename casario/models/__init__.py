"""Models trained on the listings. All predictions are out-of-sample."""
