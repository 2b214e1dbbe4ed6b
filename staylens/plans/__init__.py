"""Composed batch plans: the history seed, popular stay types and the results table."""
