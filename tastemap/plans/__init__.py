"""End-to-end plans composed from the operators, and the jobs that run them on a data folder."""
