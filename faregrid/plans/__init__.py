"""End-to-end jobs: trip questions, loads, merges, audits and validation."""
