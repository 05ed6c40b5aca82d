"""Sources and sinks: delimited files, load manifests, catalog tables."""
