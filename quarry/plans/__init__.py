"""Jobs and reports: compositions of operators that read inputs and publish tables."""
