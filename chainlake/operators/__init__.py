"""DataFrame-to-DataFrame operators over tick and chain tables."""
