"""Statistical models of rent, size and time on the market."""
