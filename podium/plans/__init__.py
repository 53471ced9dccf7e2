"""Jobs that compose the operators: the fetch-and-score cycle and the named catalog."""
