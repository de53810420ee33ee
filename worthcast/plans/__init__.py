"""Reports that read the input tables and store nothing. Each takes a session and the tables' folder."""
