"""Per-vehicle analytics: legs, trips, routes, traffic offences and vehicles travelling together."""
