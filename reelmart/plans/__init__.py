"""Jobs that build, load, validate and maintain the warehouse."""
