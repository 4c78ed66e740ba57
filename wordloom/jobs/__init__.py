"""End-to-end jobs. Each writes its output to a directory and can be rerun after an interruption."""
