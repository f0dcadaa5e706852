"""DataFrame -> DataFrame building blocks, grouped by the data they work on."""
