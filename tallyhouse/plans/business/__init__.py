"""Dimensions, the sales fact table, marts, views and dashboard metrics."""
