"""Structured Streaming jobs over the shipment change feed."""
