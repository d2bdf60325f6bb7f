"""Shared test datasets, reference implementations and assertion helpers."""
