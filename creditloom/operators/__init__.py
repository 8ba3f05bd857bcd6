"""DataFrame transformations and estimators that are independent of the data source."""
