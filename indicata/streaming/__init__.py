"""Structured Streaming: decode, classify and store the measurement message log;
publish tables as messages."""
