"""Read inputs with declared schemas and persist results."""
