"""DataFrame transformations. They take no paths and publish no output."""
