"""Analyses composed from the operators: cleaning, segment statistics, route rankings."""
