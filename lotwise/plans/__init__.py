"""Query plans of the occupancy warehouse: dimension, facts, checks, reports, dashboard, load."""
