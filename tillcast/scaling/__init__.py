"""Joins, windows, quantiles and iterative fits that stay parallel under heavy key skew."""
