"""Jobs that read, decode, encode and export messages."""
