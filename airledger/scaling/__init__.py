"""Utilities for distributing skewed keys, long series and dense spatial neighbourhoods across tasks."""
