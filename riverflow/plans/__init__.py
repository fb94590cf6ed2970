"""Hydrology domain logic: transformations from input tables to results. These modules do not publish output."""
