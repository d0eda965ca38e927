"""Writers: files in several formats, catalog tables and save-mode handling."""
