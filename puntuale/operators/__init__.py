"""DataFrame-to-DataFrame building blocks of the punctuality pipeline."""
