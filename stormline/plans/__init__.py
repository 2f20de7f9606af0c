"""Jobs and queries: operators wired to the input tables of a data folder."""
