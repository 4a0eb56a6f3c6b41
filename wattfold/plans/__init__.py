"""Named queries and jobs. Each takes a session and the input tables and returns a DataFrame."""
