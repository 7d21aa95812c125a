"""Jobs that fit a model to the accident history."""
