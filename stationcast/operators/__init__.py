"""Cleaning, profiling, regression and scoring operators."""
