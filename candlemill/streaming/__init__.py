"""The speed layer: Structured Streaming jobs that consume the message topic and the trade feed."""
