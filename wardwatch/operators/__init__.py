"""DataFrame operators: census joins, capacity, occupancy, diagnostics and the audit."""
