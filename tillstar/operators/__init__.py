"""Table-level operators of the load: cleaning, de-duplication, validation,
dimensional modelling, surrogate keys, integrity checks and merges."""
