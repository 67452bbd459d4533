"""DataFrame transformations shared across reports, designed to avoid task skew from hot keys."""
