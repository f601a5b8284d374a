"""Writers: landing inserts, bronze partition loads and retention, publishing."""
