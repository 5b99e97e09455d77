"""Structured Streaming jobs that process incoming tracker and ledger files."""
