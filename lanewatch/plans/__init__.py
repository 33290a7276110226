"""Reusable DataFrame plans that keep tasks balanced under key skew."""
