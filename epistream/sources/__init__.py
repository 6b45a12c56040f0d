"""Edges of the pipeline: input readers, snapshot documents, result topics, result tables and versioned outputs."""
