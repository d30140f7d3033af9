"""Target tables with atomic writes: either all rows of a write become visible or none do."""
