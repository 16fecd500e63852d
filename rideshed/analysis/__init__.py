"""Reports beyond the four pipeline stages, covering OD matrices, timetables, networks and what-if routing."""
