"""Structured Streaming jobs: keep the survey tables current as loads and files arrive."""
