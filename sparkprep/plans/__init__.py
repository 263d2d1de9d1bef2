"""End-to-end plans built from the operators: preprocessing, reports, training runs."""
