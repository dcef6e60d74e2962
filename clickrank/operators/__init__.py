"""DataFrame-in, DataFrame-out building blocks shared by the batch and streaming jobs."""
