"""Result tables and their incremental updates, shared by merge and streaming jobs."""
