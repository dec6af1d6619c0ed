"""End-to-end jobs that chain operators and models and write to an output folder."""
