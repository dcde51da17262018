"""Text corpus preprocessing for language model training. No other package in the library depends on it."""
