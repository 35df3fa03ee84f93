"""Reusable DataFrame operators: baskets, itemsets, rules, statistics, series, sketches, models."""
