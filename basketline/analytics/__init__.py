"""Price statistics beyond the headline index."""
