"""Jobs that read catalog tables and publish results: SQL scripts and the dashboard."""
