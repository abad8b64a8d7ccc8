"""Column functions: text normalization, masking and user-registered SQL functions."""
