"""DataFrame transformations for the attribution pipeline, and the skew-safe primitives they are built on."""
