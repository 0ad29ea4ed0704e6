"""Jobs that connect operators to their sources and sinks."""
