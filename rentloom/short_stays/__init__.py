"""Analyses of short-stay (nightly) rentals and their effect on long-term rent and supply."""
