"""Pseudonymisation of PII and secrets with consistent surrogate values."""
