"""DataFrame-to-DataFrame transformations, independent of any data source."""
