"""DataFrame -> DataFrame operators, grouped by the part of the domain they serve."""
