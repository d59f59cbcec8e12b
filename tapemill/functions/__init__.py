"""Column expressions shared by all jobs: UTC time arithmetic, strict JSON parsing and trade measures."""
