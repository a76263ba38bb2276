"""Table scans, landed-message readers and sinks."""
