"""Sources and sinks: database snapshots, landed file feeds and table writes."""
