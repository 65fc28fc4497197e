"""Structured Streaming loads of play-by-play and player game logs."""
