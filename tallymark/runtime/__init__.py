"""Runtime utilities shared by all jobs: file system access and scratch storage."""
