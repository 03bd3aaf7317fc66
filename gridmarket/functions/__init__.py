"""Column-level functions: parsing of export text and the model's scalar formulas."""
