"""Structured Streaming jobs over enrollments and leases arriving as files."""
