"""The governance warehouse: datasets and their associated agencies, policies, roles and requests."""
