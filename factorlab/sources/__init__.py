"""Readers with declared schemas, and the job sinks."""
