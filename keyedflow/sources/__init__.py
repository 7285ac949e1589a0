"""Sources and sinks: the message topic, landed reading files and keyed tables."""
