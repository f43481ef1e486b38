"""Column functions: number parsing, display formats, and the HTML helper used by extraction."""
