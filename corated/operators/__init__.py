"""DataFrame transformations. Most can be chained with ``DataFrame.transform``."""
