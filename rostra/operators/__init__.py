"""Reusable DataFrame transformations, each of which tolerates key skew."""
