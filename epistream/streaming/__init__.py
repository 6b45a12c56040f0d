"""The streaming job, its sinks and its stateful variants."""
