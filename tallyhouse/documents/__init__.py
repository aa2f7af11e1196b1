"""Vote documents: exporting the star schema as JSON and querying a document collection."""
