"""Logical plans of the warehouse: dimensions, facts, analyses, checks and weather."""
