"""DataFrame -> DataFrame building blocks; each works on batch and, where Spark allows, streaming input."""
