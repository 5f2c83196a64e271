"""Map projection formulas and coordinate reference systems."""
