"""Schema definitions, landed inputs and data lake tables."""
