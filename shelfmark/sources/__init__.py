"""Read monthly feed files and exported tables, and write exports back out as feed files."""
