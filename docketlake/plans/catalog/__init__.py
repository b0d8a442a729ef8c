"""The data catalog: table inventory, contents, lineage and usage."""
