"""Pure ``DataFrame -> DataFrame`` operators; only the sinks in ``sources`` write."""
