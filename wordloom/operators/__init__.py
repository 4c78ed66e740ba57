"""Pipeline stages, implemented as DataFrame transformations."""
