"""Structured Streaming jobs: landed booking files to seeded running visit counts."""
