"""DataFrame transformations for each pipeline stage, from feed responses to reports."""
