"""Price comparisons across services, providers, locations and time."""
