"""End-to-end plans composed from the operators: line table, repairs, datasets, stage resume."""
