"""Preparation of text corpora for language-model training.

Deduplication (whole texts, near copies, repeated passages), benchmark
decontamination, toxicity and language scoring, sharding, sequence packing and
chat formatting, each as a function from DataFrames to a DataFrame.
"""
