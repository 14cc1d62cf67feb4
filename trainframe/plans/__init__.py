"""End-to-end jobs that compose operators, read an input and write under an output path."""
