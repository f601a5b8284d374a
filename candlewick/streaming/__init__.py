"""Structured Streaming jobs over the landing area of raw API payloads."""
