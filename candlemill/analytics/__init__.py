"""Read-only reports on bars, ticks and features."""
