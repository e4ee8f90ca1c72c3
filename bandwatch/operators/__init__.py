"""DataFrame -> DataFrame operators of the load and the alert checks."""
