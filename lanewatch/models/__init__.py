"""Predictive models trained on stored historical data."""
