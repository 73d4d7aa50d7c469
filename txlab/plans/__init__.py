"""End-to-end jobs and the named queries built from the operators: raw lines,
transactions, the hourly sum, feature retrieval and serving, training and runs."""
