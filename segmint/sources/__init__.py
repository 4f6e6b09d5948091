"""Table readers, partitioned sinks, the model store and the shared work folder."""
