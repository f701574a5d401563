"""Jobs that move contact data from a source to a target."""
