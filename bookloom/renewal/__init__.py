"""Renewal prediction: whether a customer books again within the horizon following a cutoff date."""
