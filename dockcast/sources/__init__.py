"""Storage layer: declared schemas, readers, table writers and exports."""
