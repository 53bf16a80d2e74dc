"""pawprint: dated catalogue snapshots turned into typed, checked tables on Spark."""

__version__ = "0.1.0"
