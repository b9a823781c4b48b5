"""Climate statistics for states, stations and sites, computed over all valid readings."""
