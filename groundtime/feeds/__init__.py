"""DataFrame transformations for each airport feed, shared by the batch and streaming jobs."""
