"""Models trained on the readings."""
