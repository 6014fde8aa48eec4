"""DataFrame -> DataFrame operators, one module per data domain."""
