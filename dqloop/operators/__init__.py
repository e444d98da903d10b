"""Table-generic data-quality operators: checks, scoring, fixes, planning."""
