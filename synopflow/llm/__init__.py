"""Preparation of language-model training data: scoring, cleaning, deduplication,
packing and binary output of document tables, as Spark jobs."""
