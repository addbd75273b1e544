"""Sources and sinks: line tables, streaming line sources, result tables."""
