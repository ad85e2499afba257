"""Structured Streaming jobs over sensor sample streams and landed recording files."""
