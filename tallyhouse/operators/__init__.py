"""Business logic implemented as storage-agnostic DataFrame transformations."""
