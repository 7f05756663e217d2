"""Sources and sinks: typed tables, broker topics, topic replay and file tables."""
