"""Sales reports over Silver tables and load histories."""
