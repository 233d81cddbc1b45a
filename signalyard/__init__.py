"""signalyard: PySpark jobs for service-call statistics and a live transit status
board, as batch DataFrame jobs and Structured Streaming jobs over topic feeds."""
