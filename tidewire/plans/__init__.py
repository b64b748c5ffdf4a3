"""End-to-end batch jobs and the named reports built from the operators."""
