"""DataFrame-to-DataFrame transformations. They take no file paths and do not depend on the current time."""
