"""Tables and reports that are updated incrementally as OD lines arrive from the solver."""
