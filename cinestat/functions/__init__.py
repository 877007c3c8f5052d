"""Column expressions: lenient typing of export text and text handling."""
