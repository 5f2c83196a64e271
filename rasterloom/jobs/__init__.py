"""End-to-end batch jobs that read source files and write outputs."""
