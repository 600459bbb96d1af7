"""Feature derivation, storage, profiling and encoding."""
