"""Train/test splitting, feature encoding, scaling and the two forest models that score purchase orders."""
