"""Jobs that write data: extract, transform, load, validate, and the pipelines that orchestrate them."""
