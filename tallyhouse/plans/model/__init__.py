"""Jobs for customer features, rule-based scoring and the purchase propensity model."""
