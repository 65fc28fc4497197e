"""Runnable jobs: read feeds, compose operators, load and audit the warehouse."""
