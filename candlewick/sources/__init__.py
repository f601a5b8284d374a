"""Readers: stored tables, raw API payloads, seed CSV files and the pair feed."""
