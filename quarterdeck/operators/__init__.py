"""DataFrame -> DataFrame operators of the warehouse, composable with ``DataFrame.transform``."""
