"""Operators that prepare text for training language models: deduplication, scoring, filtering,
extraction, mixing and packing, each as Spark jobs over whole tables."""
