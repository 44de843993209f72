"""Named jobs: each reads the landed tables of one folder and returns a DataFrame."""
