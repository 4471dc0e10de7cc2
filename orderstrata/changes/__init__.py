"""Order change tracking based on the daily exports and the change feed."""
