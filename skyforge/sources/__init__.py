"""Table readers and writers, run logs, stream sources and the shared work folder."""
