"""Structured Streaming jobs over the payment-event stream."""
