"""Sources and sinks: the file stage, JSON scanning, lineage and table storage."""
