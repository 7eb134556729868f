"""Readers: input tables, the raw archive, bronze batches and layer tables."""
