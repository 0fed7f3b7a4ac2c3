"""Views over the raw feed responses, independent of the warehouse."""
