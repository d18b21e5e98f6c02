"""Define, build, load and export the star schema and its analytics marts."""
