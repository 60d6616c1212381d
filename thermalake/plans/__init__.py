"""End-to-end jobs. Functions named ``*_job`` take a session and the folder holding the input tables."""
