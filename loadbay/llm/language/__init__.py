"""Language identification with a byte-level convolutional network."""
