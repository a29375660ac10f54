"""Reusable DataFrame -> DataFrame operators: filters, quantiles, distributions,
profiles, location dimensions and drift tests."""
