"""Readers for the measurement feed, ARFF exports and CSV files."""
