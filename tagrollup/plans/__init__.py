"""Jobs and packaged queries built from the operators, sources and sinks."""
